"""Test that objects with any name are written once, in full, inside their bucket directory."""

import hashlib
from pathlib import PurePosixPath

from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.samples import time_at, make_df, make_upload
from tillstream.jobs.landing import land_uploads, verify_landing
from tillstream.sources.stores import FolderStore
from tillstream.storage.objects import list_files_recursive, stored_name
from tillstream.streaming.announcements import publish_missing_notifications
from tillstream.streaming.messaging import Topics

NAME_FRAGMENTS = [*"aA/._%+:é\0", "%2E", ".object", ".csv", "x" * 150]
names = st.lists(st.sampled_from(NAME_FRAGMENTS), max_size=4).map("".join)


@given(st.lists(st.tuples(names, names), unique=True, max_size=30))
def test_encoded_paths_are_safe_and_never_collide(objects):
    paths = [PurePosixPath(stored_name(bucket, name)) for bucket, name in objects]
    assert len(set(paths)) == len(objects)
    assert not set(paths) & {parent for path in paths for parent in path.parents}
    for path, (_, name) in zip(paths, objects):
        assert len(path.parts) == name.count("/") + 2
        assert all(
            part[0] not in "._" and len(part.encode()) < 256 for part in path.parts
        )
        assert path.name.endswith(".csv") == name.endswith(".csv")


def land_and_verify(spark, root, uploads):
    uploads_df = land_uploads(make_df(spark, "bucket_objects", uploads), str(root))
    return verify_landing(uploads_df, str(root))


def test_existing_file_is_never_overwritten(spark, tmp_path):
    uploads = [
        make_upload("d/a.csv", b"later", created_at=time_at(days=1)),
        make_upload("d/a.csv", b"first"),
    ]
    expected = ("shop", "d/a.csv", 2, 5, hashlib.sha256(b"first").hexdigest(), 1)
    assert collect_rows(land_and_verify(spark, tmp_path, uploads)) == [expected]
    file_path = tmp_path / "shop/d/a.csv"
    original_mtime = file_path.stat().st_mtime_ns

    assert collect_rows(land_and_verify(spark, tmp_path, uploads)) == [expected]
    assert collect_rows(land_and_verify(spark, tmp_path, uploads[:1])) == [
        (*expected[:2], None, *expected[3:])
    ]
    assert (file_path.read_bytes(), file_path.stat().st_mtime_ns) == (
        b"first",
        original_mtime,
    )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [file_path]


def test_landed_objects_round_trip_with_original_names(spark, tmp_path):
    edge_case_names = [
        "a",
        "a/b",
        "../../up.csv",
        "/x//_y/.z",
        "",
        ".csv",
        ".object",
        "é 霧+%41:*?[1].csv",
    ]
    edge_case_names += ["é" * 300 + ".csv", "day_wise/" + "deep/" * 900 + "x.csv"]
    root = tmp_path / "objects"
    land_and_verify(
        spark,
        root,
        [
            make_upload(name, name.encode() + b"!", bucket="my.shop")
            for name in edge_case_names
        ],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["objects"]

    store = FolderStore(spark, str(root))
    expected = [(name, name.encode() + b"!") for name in edge_case_names]
    listing_df = store.uploads().filter("bucket_name = 'my.shop'")
    assert_same_rows(listing_df.select("object_name", "file_bytes"), expected)
    assert collect_rows(store.objects("day_wise").select("object_name")) == [
        (edge_case_names[-1],)
    ]
    paths_df = spark.createDataFrame(
        [(f"gs://my.shop/{name}",) for name in edge_case_names], "path string"
    )
    assert_same_rows(
        store.fetch(paths_df).select("object_name", "file_bytes"), expected
    )


def test_fetch_reads_plain_files_and_blocks_path_traversal(spark, tmp_path):
    (tmp_path / "objects/shop").mkdir(parents=True)
    (tmp_path / "objects/shop/Côte, x.csv").write_bytes(b"inside")
    (tmp_path / "outside.csv").write_bytes(b"outside")
    invalid_paths = [
        "shop/../../outside.csv",
        "../outside.csv",
        f"/{tmp_path}/outside.csv",
    ]
    invalid_paths += [
        "shop/Côte, x.csv/y.csv",
        "shop/\0.csv",
        "shop/" + "x/" * 3000 + "y.csv",
    ]
    paths = [(f"gs://{name}",) for name in ["shop/Côte, x.csv", *invalid_paths]]
    store = FolderStore(spark, str(tmp_path / "objects"))
    fetched_df = store.fetch(spark.createDataFrame(paths, "path string"))
    assert_same_rows(
        fetched_df.select("file_bytes"), [(b"inside",), *[(None,)] * len(invalid_paths)]
    )


def test_schemeless_root_resolves_on_default_filesystem(spark, tmp_path, mounted_root):
    expected = ("shop", "a.csv", 1, 5, hashlib.sha256(b"first").hexdigest(), 0)
    assert collect_rows(
        land_and_verify(spark, f"{mounted_root}/new", [make_upload("a.csv", b"first")])
    ) == [expected]
    assert (tmp_path / "new/shop/a.csv").read_bytes() == b"first"


def test_empty_and_hidden_files_are_included_in_listings_and_notifications(
    spark, tmp_path
):
    files = {"d/a.csv": b"a", "d/_b.csv": b"b", "d/_x/y/.c.csv": b"c", "e%41.csv": b""}
    for name, content in files.items():
        (tmp_path / "objects/shop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "objects/shop" / name).write_bytes(content)
    listing_df = list_files_recursive(spark, f"{tmp_path}/objects/shop").select(
        "stored_name", "size_bytes"
    )
    assert_same_rows(
        listing_df, [(name, len(content)) for name, content in files.items()]
    )

    uploads_df = FolderStore(spark, f"{tmp_path}/objects").uploads()
    assert_same_rows(
        uploads_df.select("object_name", "file_bytes"), list(files.items())
    )
    topics = Topics(spark, tmp_path / "topics")
    empty_messages_df = make_df(spark, "notifications", [])
    assert_same_rows(
        publish_missing_notifications(uploads_df, empty_messages_df, topics),
        [("shop", x) for x in files],
    )
