"""Builders for small test inputs. All data is synthetic, including the corrupted text."""

import csv
import io
import json
import os
import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.schemas import CSV_NAMES, DATASET_SCHEMAS, INVOICE_COLUMNS
from tillstream.sources.datasets import ParquetSource
from tillstream.sources.stores import UploadLogStore

START = datetime(2024, 3, 1, 10)
HEADER = ",".join(CSV_NAMES.values())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(**offset):
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def make_line(**changes):
    """Build a valid raw invoice line worth 15.30, then apply `changes` as overrides."""
    values = {
        "invoice_no": "5001",
        "stock_code": "LAMP",
        "description": "TIN LAMP",
        "quantity": "6",
        "invoice_date": START,
        "unit_price": "2.55",
        "customer_id": "412.0",
        "country": "Norland",
    } | changes
    invoice_date = values["invoice_date"]
    values.setdefault(
        "received_at", invoice_date if isinstance(invoice_date, datetime) else START
    )
    string_values = {
        name: None if values[name] is None else str(values[name])
        for name in INVOICE_COLUMNS
    }
    return values | string_values


def csv_bytes(lines, columns=INVOICE_COLUMNS, **dialect):
    """Serialize raw invoice lines to CSV bytes with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(CSV_NAMES.get(name, name) for name in columns)
    writer.writerows([line.get(name) for name in columns] for line in lines)
    return buffer.getvalue().encode()


def make_upload(name, content, bucket="shop", **changes):
    """Build an upload log row. `content` is bytes or a list of raw invoice lines."""
    content = content if isinstance(content, bytes) else csv_bytes(content)
    row = {
        "bucket_name": bucket,
        "object_name": name,
        "created_at": START,
        "file_bytes": content,
    }
    return row | changes


def notice(name, bucket="shop", **changes):
    """Build an object notification row. If `name` is bytes, use it as the raw payload."""
    payload = name
    if isinstance(name, str):
        payload = json.dumps({"bucket": bucket, "name": name}).encode()
    return {"published_at": START, "payload": payload} | changes


def make_arrow_table(dataset, rows, first_id=1):
    """Build an Arrow table with the dataset's schema. Omitted IDs default to the row number."""
    fields = [field.split() for field in DATASET_SCHEMAS[dataset].split(", ")]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    rows_with_ids = [
        {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_df(spark, dataset, rows):
    """Build a DataFrame with the dataset's schema."""
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def make_export_df(spark, lines):
    """Build an `invoice_lines` DataFrame from raw invoice lines."""
    return make_df(spark, "invoice_lines", lines)


class MicroBatchSource:
    """Directory-backed test source for one dataset, with one Parquet file per micro-batch."""

    def __init__(self, spark, folder, dataset):
        self._folder = Path(folder, dataset)
        self._folder.mkdir()
        self._dataset = dataset
        self._files = self._rows = 0
        self.source = ParquetSource(spark, str(self._folder), DATASET_SCHEMAS[dataset])

    def deliver(self, *batches):
        for rows in batches:
            self._files += 1
            staging_path = self._folder / "_draft"
            pq.write_table(
                make_arrow_table(self._dataset, rows, self._rows + 1), staging_path
            )
            os.utime(staging_path, (1_700_000_000 + self._files,) * 2)
            staging_path.rename(self._folder / f"{self._files}.parquet")
            self._rows += len(rows)

    def read(self):
        return self.source.read()

    def stream(self):
        return self.source.stream(max_files_per_batch=1)


def make_upload_store(spark, folder, uploads):
    """Build an `UploadLogStore` backed by the given uploads."""
    upload_log = MicroBatchSource(spark, folder, "bucket_objects")
    upload_log.deliver(uploads)
    return UploadLogStore(upload_log.source)


def write_datasets(folder, **rows_by_dataset):
    """Write every dataset to `folder` as Parquet. Omitted datasets are written empty."""
    for name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_dataset.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


_DELAY_SECONDS = [-60, 1, 20, 7219, 7220, 10**6]
_DIRTY_VALUES = {
    "invoice_no": [None, "", "None"],
    "stock_code": [None, "", "None", "p1", "P1 ", "É|😀", "￮"],
    "description": [None, "", 'A "B", C\\', " two\r\nlines ", "😀\n"],
    "quantity": [
        None,
        "",
        "0",
        "-0",
        "6.0",
        " 6 ",
        "+6",
        "-2",
        "-40",
        "1e3",
        "30000000000",
    ],
    "invoice_date": [
        None,
        "",
        "2/29/2024 8:05",
        "2024-2-29  8:05:00",
        "2024-02-29T08:05:00.75",
        "2024-02-30 08:05:00",
        "2024-04-06 15:15:00",
        "1969-12-31 23:59:59",
        "1500-03-01 00:00:19",
    ],
    "unit_price": [
        None,
        "",
        "0",
        "-1",
        "nan",
        "inf",
        "-inf",
        "2.675",
        "0.125",
        "2,5",
        "99.0",
    ],
    "customer_id": [None, "", " ", "nan", "007", "7.9", "-0.5", "K7", "1e30"],
    "country": [
        None,
        "",
        "NA",
        "None",
        "velmoria",
        "Velmoria ",
        "../A/B",
        "霧",
        "Nor\nland",
    ],
}


def make_edge_case_lines(count, seed):
    """Generate four months of lines with few customers and products, and many dirty values, ties and duplicates."""
    rng = random.Random(seed)
    lines = []
    while len(lines) < count:
        invoice_date = time_at(
            days=rng.randrange(-3, 125), seconds=rng.choice([0, 19, 20, 1800, 3601])
        )
        invoice = {
            "invoice_no": f"{seed}-{len(lines)}",
            "invoice_date": invoice_date,
            "customer_id": f"{rng.randrange(12)}.0",
            "country": rng.choice(["Velmoria", "Velmoria", "Norland"]),
        }
        product_offset = rng.randrange(3) * 10
        for product in rng.sample(range(10), rng.choice([1, 2, 3, 4, 10])):
            line = make_line(
                **invoice,
                stock_code=f"P{product_offset + product}",
                quantity=rng.choice([1, 2, 2, 5, -1]),
                unit_price=rng.choice(["1.0", "2.0", "2.0", "4.0"]),
                received_at=invoice_date
                + timedelta(seconds=rng.choice(_DELAY_SECONDS)),
            )
            if rng.random() < 0.3:
                column = rng.choice(INVOICE_COLUMNS)
                line[column] = rng.choice(_DIRTY_VALUES[column])
            lines += [line] * rng.choice([1, 1, 1, 1, 2])
    return lines


def write_edge_case_datasets(folder):
    """Write small datasets with a high proportion of edge cases to `folder`."""
    line_batches = [make_edge_case_lines(25, seed) for seed in range(1, 9)]
    uploads = [
        make_upload("day_wise/", b""),
        make_upload("day_wise/a.csv", line_batches[0]),
        make_upload("day_wise/a.csv", line_batches[1]),
        make_upload(
            "day_wise/a.csv",
            line_batches[2],
            created_at=time_at(minutes=5),
            content_type="text/csv",
        ),
        make_upload("day_wise/b.csv", b"", created_at=time_at(days=70)),
        make_upload("day_wise/b.csv", line_batches[3]),
        make_upload(
            "day_wise/_c d+%41:[1].csv",
            csv_bytes(line_batches[4], quoting=csv.QUOTE_ALL),
        ),
        make_upload(
            "day_wise/../../copy.csv", line_batches[2], created_at=time_at(days=1)
        ),
        make_upload("day_wise/a.CSV", line_batches[5]),
        make_upload("day_wise/bad.csv", csv_bytes(line_batches[5]) + b"\xff"),
        make_upload(
            "day_wise/headless.csv", csv_bytes(line_batches[5], INVOICE_COLUMNS[1:])
        ),
        make_upload("day_wise/header.csv", b"\r\n\n" + HEADER.encode()),
        make_upload(
            "day_wise/short.csv",
            f"{HEADER}\r1,P1,,2,2024-03-01 10:00:00,1.5,7\r1,P1".encode(),
        ),
        make_upload(
            "region_wise/A/B.csv",
            b"\xef\xbb\xbf" + csv_bytes(line_batches[2], INVOICE_COLUMNS[::-1]),
        ),
        make_upload(
            "region_wise/霧.csv",
            csv_bytes(line_batches[6], ["Till", *INVOICE_COLUMNS, "Till"]),
        ),
        make_upload(
            "day_wise/a.csv",
            line_batches[7],
            "other.shop",
            created_at=datetime(2024, 4, 30, 23, 55),
        ),
        make_upload("notes", b"\x00\x01"),
        make_upload("notes/more", b"\x00\x01"),
    ]
    upload_notifications = [
        notice(
            row["object_name"], row["bucket_name"], published_at=row["created_at"] + lag
        )
        for row, lag in zip(
            uploads, cycle(timedelta(minutes=lag) for lag in (10, 7, -1440))
        )
    ]
    malformed_payloads = [
        b"",
        b"null",
        b"[1]",
        b'{"bucket": "shop", "name": 7}',
        b'{"bucket": "sh',
        b"\xff",
    ]
    messages = [
        row | {"message_id": message_id}
        for message_id, row in enumerate(
            [
                *upload_notifications,
                notice("lost.csv"),
                *map(notice, malformed_payloads),
            ]
        )
    ]
    texts = [None, "", " padded\r\nlines ", "é😀", "é😀"]
    pairs = [(None, 1), (None, None), ("", 2), ("None", 3), ("void", None)]
    pairs += [("big", 2**31 - 1)] * 3
    pairs += [("eighth", 1), *[("eighth", 0)] * 7, ("tiny", -1), *[("tiny", 0)] * 300]
    return write_datasets(
        folder,
        invoice_lines=make_edge_case_lines(1500, seed=0),
        bucket_objects=uploads,
        notifications=messages + messages[::3],
        outgoing_messages=[
            {"topic": topic, "message_text": text, "requested_at": START}
            for topic in ["news", "a/b", "News", "", None]
            for text in texts
        ],
        topics=[
            {"topic": topic, "created_at": START} for topic in ["news", "a/b", "unused"]
        ],
        keyed_pairs=[{"k": key, "v": value} for key, value in pairs],
        documents=[{"text": text} for text in [*texts, "It's a_b: a_b, ½ ée 霧 IT'S"]],
    )
