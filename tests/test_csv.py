"""Test CSV reads against Python's csv module and CSV writes with exact round trips."""

import csv
import io
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from feedgauge.plans import batch_files, extraction
from feedgauge.queries import storage
from feedgauge.schemas import POST_FIELDS
from feedgauge.sources import csv_folders
from feedgauge.sources.batch_exports import BatchExports
from feedgauge.sources.csv_files import parse_files, read_whole_files
from feedgauge.sources.tables import read_input
from feedgauge.sources.theme_archive import ThemeArchive
from tests.support import (
    NOW,
    assert_same_rows,
    make_feed_page,
    make_df,
    post_markup,
    make_raw_post,
    read_rows,
    collect_rows,
)

CHARACTERS = 'a0,;" \\\n\r\t#🙂\0\ufeff\ufffe\uffff'
FIELDS = st.text(CHARACTERS, max_size=6)
few_examples = settings(max_examples=15, deadline=None, database=None)


def to_csv_text(records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def empty_to_null(record):
    return [field or None for field in record]


def read_batch_records(data_dir, folder, delimiter):
    for file in read_rows(data_dir, "batch_files"):
        if file["folder"] == folder:
            _, *records = csv.reader(
                io.StringIO(file["content"], newline=""), delimiter=delimiter
            )
            yield from (
                (file, position, empty_to_null(row))
                for position, row in enumerate(records)
            )


@few_examples
@given(
    st.lists(st.lists(FIELDS, min_size=2, max_size=4), min_size=40),
    st.sampled_from(",;"),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parses_csv_writer_output(spark, records, delimiter, line_ending, quoting):
    content = to_csv_text(
        [list("abc"), *records],
        delimiter=delimiter,
        lineterminator=line_ending,
        quoting=quoting,
    )
    files_df = make_df(spark, [("\N{BYTE ORDER MARK}" + content,)], "content string")
    parsed_df = parse_files(
        files_df, StructType.fromDDL("a string, b string, c string"), delimiter
    )
    assert parsed_df.count() == len(records)
    expected = [
        (i, *empty_to_null(record))
        for i, record in enumerate(records)
        if len(record) == 3
    ]
    assert (
        collect_rows(parsed_df.filter("is_well_formed"), "record_pos", "a", "b", "c")
        == expected
    )


def test_parses_all_short_strings_exactly(spark):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(CHARACTERS, repeat=length)
    ]
    files_df = make_df(
        spark, [(to_csv_text([("a", "b"), *zip(values, values)]),)], "content string"
    )
    parsed_df = parse_files(files_df, StructType.fromDDL("a string, b string"))
    assert collect_rows(parsed_df, "record_pos", "a", "b") == [
        (i, v, v) for i, v in enumerate(values)
    ]


def test_preserves_unescaped_quotes_and_skips_blank_lines(spark):
    files_df = make_df(
        spark, [('a,b\n5" disk,x\n\n"y",z',), ("",), ('""\n',)], "content string"
    )
    parsed_df = parse_files(files_df, StructType.fromDDL("a string, b string"))
    assert collect_rows(parsed_df, "record_pos", "a", "b") == [
        (0, '5" disk', "x"),
        (1, "y", "z"),
    ]


def test_reads_sample_theme_files(spark, sample_dir):
    expected = []
    for file, _, (index, *fields) in read_batch_records(sample_dir, "themes", ","):
        theme = file["file_name"][:-21]
        time_suffix = file["file_name"][-20:]
        captured_minute = datetime.strptime(time_suffix, "%H_%M_%d_%m_%Y.csv")
        expected.append((file["file_id"], theme, captured_minute, int(index), *fields))
    assert_same_rows(
        collect_rows(storage.read_theme_files(spark, sample_dir)), expected
    )


def test_enriches_sample_run_files(spark, sample_dir):
    expected = [
        (file["file_id"], *fields)
        for file, _, fields in read_batch_records(sample_dir, "runs", ",")
    ]
    enriched_df = storage.enrich_run_files(spark, sample_dir)
    assert_same_rows(collect_rows(enriched_df.drop("followers")), expected)
    assert 0 < enriched_df.filter("followers > 0").count() < len(expected)


@pytest.mark.parametrize(
    ("name", "index", "expected"),
    [
        ("a_b c_02_30_29_03_2026.csv", "7", ("a_b c", datetime(2026, 3, 29, 2, 30), 7)),
        ("IA_10_00_31_02_2026.csv", "1.5", (None, None, None)),
        ("notes.csv", "", (None, None, None)),
    ],
)
def test_parses_theme_file_name_and_row_index(spark, name, index, expected):
    content = to_csv_text([["", *POST_FIELDS], [index, *POST_FIELDS], ["too", "short"]])
    posts_df = batch_files.parse_theme_files(
        make_df(spark, [(1, "themes", name, content)], "batch_files")
    )
    assert collect_rows(posts_df, "file_theme", "captured_minute", "row_index") == [
        expected
    ]


def test_read_whole_files_returns_stable_names_and_ids(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text("x\n1\n")
    (tmp_path / "notes.txt").write_text("no table")
    initial_rows = collect_rows(read_whole_files(spark, str(tmp_path)))
    assert [row[1:] for row in initial_rows] == [("a b+c.csv", "x\n1\n")]
    (tmp_path / "0.csv").write_text("x\n")
    assert initial_rows[0] in collect_rows(read_whole_files(spark, str(tmp_path)))


@few_examples
@given(st.lists(st.tuples(*[FIELDS | st.none()] * 3), min_size=30), FIELDS)
def test_batch_exports_round_trip(spark, tmp_path_factory, values, batch):
    columns = ("author", "text", "theme")
    posts = [
        make_raw_post(batch, i, **dict(zip(columns, row)))
        for i, row in enumerate(values)
    ]
    exports = BatchExports(spark, str(tmp_path_factory.mktemp("exports")))
    exports.write_csv(make_df(spark, posts, "raw_posts"))
    for exported_df in (exports.read_runs(), exports.read_themes()):
        assert_same_rows(
            collect_rows(exported_df, "batch", *columns),
            [(batch, *empty_to_null(row)) for row in values],
        )


def test_exported_files_have_header_and_leading_index_column(spark, tmp_path):
    posts = [make_raw_post("b", position, text='say "hi"\n') for position in (9, 4)]
    BatchExports(spark, str(tmp_path)).write_csv(make_df(spark, posts, "raw_posts"))
    (file,) = tmp_path.glob("themes/run=b/search=finance/*.csv")
    with file.open(newline="") as stream:
        header, *records = csv.reader(stream)
    assert header == ["row_index", *POST_FIELDS]
    assert [(record[0], record[3]) for record in records] == [
        ("0", 'say "hi"\n'),
        ("1", 'say "hi"\n'),
    ]


def test_large_batch_is_split_into_files_with_contiguous_row_index(spark, tmp_path):
    posts = [
        make_raw_post("b", i, text=str(i), theme="abc"[i % 3])
        for i in reversed(range(9000))
    ]
    exports = BatchExports(spark, str(tmp_path))
    exports.write_csv(make_df(spark, posts, "raw_posts"))
    assert len(list(tmp_path.glob("themes/run=b/search=a/*.csv"))) > 3
    expected = [(str(i), i // 3) for i in range(9000)]
    assert_same_rows(collect_rows(exports.read_themes(), "text", "row_index"), expected)


def test_rewrite_overwrites_whole_batch_and_preserves_other_batches(spark, tmp_path):
    def write_posts(*rows):
        posts = [
            make_raw_post(batch, i, theme=theme, text=text)
            for i, (batch, theme, text) in enumerate(rows)
        ]
        exports.write_csv(make_df(spark, posts, "raw_posts"))

    exports = BatchExports(spark, str(tmp_path))
    write_posts(("a/1", "IA", "old"), ("a/1", "é x", "gone"), ("b", "é x", "kept"))
    write_posts(("a/1", "IA", "new"))
    for exported_df in (exports.read_runs(), exports.read_themes()):
        assert collect_rows(exported_df, "batch", "text") == [
            ("a/1", "new"),
            ("b", "kept"),
        ]


def test_many_small_files_are_read_into_few_partitions(spark, tmp_path):
    posts = [make_raw_post(f"b{i % 40}", i, theme=f"t{i // 40}") for i in range(600)]
    exports = BatchExports(spark, str(tmp_path))
    exports.write_csv(make_df(spark, posts, "raw_posts"))
    assert len(list(tmp_path.glob("themes/*/*/*"))) == 600
    exported_df = exports.read_themes()
    assert exported_df.rdd.getNumPartitions() <= max(
        8, spark.sparkContext.defaultParallelism
    )
    expected = [(row["batch"], row["theme"], 0) for row in posts]
    assert_same_rows(collect_rows(exported_df, "batch", "theme", "row_index"), expected)


@pytest.mark.parametrize("tasks_write", [True, False])
def test_direct_task_io_and_spark_csv_are_interoperable(
    spark, tmp_path, monkeypatch, tasks_write
):
    # Synthetic texts built from characters that are edge cases for CSV.
    texts = [None, "", "long " * 50_000, *map("".join, product(CHARACTERS, repeat=2))]
    posts = [
        make_raw_post("a b", i, author=text, text=text) for i, text in enumerate(texts)
    ]
    exports = BatchExports(spark, str(tmp_path / "é 100%"))
    monkeypatch.setattr(csv_folders, "_is_mounted", lambda uri: tasks_write)
    exports.write_csv(
        make_df(spark, [make_raw_post("a b", 0, theme="gone")], "raw_posts")
    )
    exports.write_csv(make_df(spark, posts, "raw_posts"))
    monkeypatch.setattr(csv_folders, "_is_mounted", lambda uri: not tasks_write)
    expected = [("a b", text or None, text or None) for text in texts]
    for exported_df in (exports.read_runs(), exports.read_themes()):
        assert_same_rows(collect_rows(exported_df, "batch", "author", "text"), expected)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_archive_contains_every_search_in_page_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pages = sorted(
        read_rows(data_dir, "feed_pages"), key=lambda page: page["captured_at"]
    )
    latest_captures = {
        (page["batch"], page["theme"]): page["captured_at"] for page in pages
    }
    posts = extraction.extract_posts(read_input(spark, data_dir, "feed_pages"))
    posts = posts.withColumn("date", posts["date_text"])
    posts = collect_rows(posts, "page_id", "post_pos", "batch", *POST_FIELDS)

    expected = []
    for (batch, theme), captured_at in latest_captures.items():
        minute = captured_at.replace(second=0, microsecond=0)
        file_info = batch, f"{theme}_{minute:%H_%M_%d_%m_%Y}.csv", theme, minute
        file_rows = [
            empty_to_null(row[3:])
            for row in posts
            if (row[2], row[-1]) == (batch, theme)
        ]
        expected += [(*file_info, i, *row) for i, row in enumerate(file_rows)] or [
            (*file_info, *[None] * 9)
        ]
    assert_same_rows(
        collect_rows(storage.archive_theme_files(spark, data_dir)), expected
    )


def test_archive_round_trips_and_rerun_overwrites_only_its_batches(spark, tmp_path):
    def archive_pages(*pages):
        batch_files.run_theme_archive(
            make_df(spark, pages, "feed_pages"), str(tmp_path)
        )
        return sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*.csv")
        )

    archive_pages(
        make_feed_page(1, None, batch="a", theme=".x/y"),
        make_feed_page(2, post_markup("old"), theme="gone"),
    )
    paths = archive_pages(make_feed_page(3, post_markup('say "hi",\\\n#2')))
    assert paths == [
        "run=a/~2Ex~2Fy_13_04_25_04_2025.csv",
        "run=b1/IA_13_04_25_04_2025.csv",
    ]
    assert (tmp_path / paths[0]).read_text() == '""\n'
    assert (tmp_path / paths[1]).read_text().startswith(",author,author_link,")
    posts_df = batch_files.parse_theme_files(read_whole_files(spark, str(tmp_path)))
    columns = "file_theme", "captured_minute", "row_index", "text"
    assert collect_rows(posts_df, *columns) == [("IA", NOW, 0, 'say "hi",\\\n#2')]


def test_large_search_is_written_in_bounded_chunks(
    spark, as_on_a_cluster, monkeypatch, tmp_path
):
    file_exprs = "'b' AS batch", "'large.csv' AS file_name"
    field_exprs = (
        f"repeat(string(id), if(id < 8, 50000, 1)) AS {name}" for name in POST_FIELDS
    )
    posts_df = spark.range(2499, -1, -1).selectExpr("id", *file_exprs, *field_exprs)
    chunk_sizes = []
    original_map_in_arrow = type(posts_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        chunk_sizes.extend(len(text) for *_, text in df.collect() if text)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(posts_df), "mapInArrow", spy_map_in_arrow)
    ThemeArchive(spark, str(tmp_path)).write(
        spark.range(1).selectExpr(*file_exprs), posts_df, ("id",)
    )
    _, *records = csv.reader(io.StringIO((tmp_path / "run=b/large.csv").read_text()))
    assert records == [
        [str(i), *[str(i) * (50000 if i < 8 else 1)] * 8] for i in range(2500)
    ]
    assert len(chunk_sizes) < 10 and max(chunk_sizes) < 1_500_000
