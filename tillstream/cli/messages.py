"""Commands that publish and consume messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.cli import options
from tillstream.cli.options import Arguments, command, option, required_option
from tillstream.cli.streams import follow
from tillstream.sources.kafka import KafkaTopic
from tillstream.sources.uploads import DAY_FOLDER, is_csv_in
from tillstream.streaming.announcements import publish_missing_notifications
from tillstream.streaming.messaging import PULL_SIZE, Subscription, Topics
from tillstream.streaming.runner import RunConfig

_SUBSCRIPTION_OPTION = required_option(
    "--subscription", "the folder that records this consumer's progress"
)
_TOPIC_OPTION = required_option(
    "--topic", "the topic; in a folder of topics it is created if it is missing"
)


def _open_subscription(messages: DataFrame, args: Arguments) -> Subscription:
    id_type = dict(messages.dtypes)["message_id"]
    return Subscription(messages.sparkSession, args.subscription, id_type)


@command(
    "publish",
    options.MESSAGE_STORE_OPTION,
    _TOPIC_OPTION,
    option(
        "--message", "a text to publish; may be repeated", action="append", default=[]
    ),
)
def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish text messages to a topic."""
    messages = spark.createDataFrame(
        enumerate(args.message), "request_id bigint, message_text string"
    )
    if args.kafka:
        KafkaTopic(spark, args.kafka, args.topic).publish(messages)
        return messages
    topics = Topics(spark, args.messages)
    topics.create_one(args.topic)
    return topics.publish(messages.withColumn("topic", lit(args.topic)))


@command(
    "announce",
    options.OBJECT_STORE_OPTION,
    option("--folder", "the folder to announce in each bucket", default=DAY_FOLDER),
    required_option("--messages", "a folder of topics"),
    _TOPIC_OPTION,
)
def announce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a notification for each stored CSV file that doesn't have one in the topic yet."""
    topics = Topics(spark, args.messages)
    topics.create_one(args.topic)
    files = options.uploads(spark, args, with_bytes=False).filter(
        is_csv_in(args.folder)
    )
    return publish_missing_notifications(
        files, topics.topic(args.topic).read(), topics, args.topic
    )


@command(
    "listen",
    *options.MESSAGE_OPTIONS,
    _SUBSCRIPTION_OPTION,
    options.POLL_INTERVAL_OPTION,
)
def listen(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record and acknowledge every message as it arrives."""
    messages = options.messages(spark, args).stream()
    subscription = _open_subscription(messages, args)
    follow(subscription.listen(messages, RunConfig(args.every)))
    return subscription.received()


@command(
    "pull",
    *options.MESSAGE_OPTIONS,
    _SUBSCRIPTION_OPTION,
    option("--max-messages", "the most messages to take", type=int, default=PULL_SIZE),
    option(
        "--acknowledge",
        "first acknowledge these undecodable messages by their ids",
        nargs="+",
    ),
)
def pull(spark: SparkSession, args: Arguments) -> DataFrame:
    """Pull and acknowledge the oldest pending messages."""
    messages = options.messages(spark, args).read()
    subscription = _open_subscription(messages, args)
    if args.acknowledge:
        subscription.acknowledge(args.acknowledge)
    return subscription.pull(messages, args.max_messages).orderBy("pull_order")
