"""Tests for readers, writers and versioned tables."""

import gzip

import pytest
from pyspark.errors import PySparkException

from starsift.sources import readers, versioned
from starsift.sources.reports import write_betweenness_report
from starsift.sources.schemas import project_fields
from starsift.sources.versioned import (
    AppendTable,
    StateTable,
    UpsertTable,
    VersionedCounters,
    open_table,
)
from starsift.sources.writers import write_csv
from tests.helpers import (
    assert_same_rows,
    create_df,
    count_started_jobs,
    read_report_text,
)

COUNT_SCHEMA = "key string, n bigint"


def test_json_exports_match_source_tables(spark, small_folder, tmp_path):
    for name, reader in [
        ("reviews", readers.read_reviews),
        ("businesses", readers.read_businesses),
    ]:
        source_df = readers.load_table(spark, small_folder, name)
        export_df = source_df.withColumnsRenamed(
            {"review_date": "date", "business_name": "name"}
        )
        export_df.write.json(f"{tmp_path}/{name}", compression="gzip")
        assert_same_rows(
            reader(spark, f"{tmp_path}/{name}"), source_df.drop("review_text")
        )


def test_json_fields_are_cast_to_schema_types(spark, tmp_path):
    lines = [
        '{"user_id": "a", "average_stars": "4.5"}',
        "",
        ' {"average_stars": "n/a", "x": {}} ',
    ]
    (tmp_path / "users").write_text("\n".join(lines))
    assert_same_rows(
        readers.read_users(spark, f"{tmp_path}/users"), [("a", 4.5), (None, None)]
    )


# Intentionally malformed JSON lines.
@pytest.mark.parametrize(
    "bad", ['{"user_id": "cut', "not json", '{"user_id": "b"}' * 2]
)
def test_malformed_json_line_is_reported_even_if_filtered_out(spark, tmp_path, bad):
    (tmp_path / "users.json").write_text('{"user_id": "a"}\n' + bad)
    with pytest.raises(
        ValueError, match="Malformed JSON line in .*users.json"
    ) as exc_info:
        readers.read_users(spark, f"{tmp_path}/users.json").filter(
            "user_id = 'a'"
        ).count()
    assert bad in str(exc_info.value)


# Intentionally malformed JSON lines.
@pytest.mark.parametrize("bad", ["{'user_id': 'b'}", '{"user_id": "b", "unread": NaN}'])
def test_invalid_syntax_in_json_object_raises(spark, tmp_path, bad):
    (tmp_path / "users.json").write_text('{"user_id": "a"}\n' + bad)
    with pytest.raises(
        ValueError, match="Malformed JSON line in .*users.json"
    ) as exc_info:
        readers.read_users(spark, f"{tmp_path}/users.json").collect()
    assert bad in str(exc_info.value)


def test_json_input_is_scanned_once(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"user_id": "a"}')
    jobs_before = count_started_jobs(spark)
    users = readers.read_users(spark, f"{tmp_path}/users.json")
    assert count_started_jobs(spark) == jobs_before + 1
    assert not any(name.endswith(".json") for name in users.inputFiles())


def test_csv_headers_are_dropped_per_file_regardless_of_input_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "64")
    rows = [f"user{n},place,{n % 5}" for n in range(30)]
    header = "who,what,stars"
    (tmp_path / "a.csv").write_text("\r\n".join([header, *rows[:9], header, *rows[9:]]))
    gzip_lines = ["u, b", '"x,""y""", z , 2 ,more', "", ",b,n/a", header]
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(gzip_lines).encode()))
    expected = [(f"user{n}", "place", float(n % 5)) for n in range(30)]
    expected += [('x,"y"', " z ", 2.0), (None, "b", None), ("who", "what", None)]
    assert_same_rows(
        readers.read_interactions(spark, str(tmp_path), with_rating=True), expected
    )


def test_ratings_csv_round_trip(spark, small_folder, tmp_path):
    ratings = readers.load_table(spark, small_folder, "ratings")
    write_csv(ratings.repartition(3), str(tmp_path))
    assert_same_rows(
        readers.read_interactions(spark, str(tmp_path), with_rating=True), ratings
    )


def test_partitioned_table_is_detected_as_parquet(spark, small_folder, tmp_path):
    df = readers.load_table(spark, small_folder, "interactions")
    df.selectExpr("*", "2019 AS year").write.partitionBy("year").parquet(
        f"{tmp_path}/table"
    )
    assert_same_rows(readers.read_interactions(spark, f"{tmp_path}/table"), df)


def test_reads_points_of_any_dimension(spark, tmp_path):
    lines = ["1,2,0.5,-1e2", "9007199254740993,, 3 ", "id,label,x", "", "4,0,nan"]
    (tmp_path / "points.txt").write_text("\n".join(lines))
    expected = [(1, 2, [0.5, -100.0]), (9007199254740993, None, [3.0]), (4, 0, [None])]
    assert_same_rows(readers.read_points(spark, f"{tmp_path}/*.txt"), expected)


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        readers.read_reviews(spark, f"{tmp_path}/nowhere")


def test_projection_casts_to_target_schema(spark):
    df = create_df(
        spark, [("b", "4.5", 1), ("c", "n/a", 2)], "id string, stars string, other int"
    )
    assert_same_rows(
        project_fields(df, "stars double, id string"), [(4.5, "b"), (None, "c")]
    )


def test_large_scores_are_written_without_scientific_notation(spark, tmp_path):
    scores = [("a", "b", 120000000.0), ("a", "c", 3986.4873015873018), ("b", "c", 1.05)]
    df = create_df(spark, scores, "src string, dst string, betweenness double")
    write_betweenness_report(df, str(tmp_path))
    assert read_report_text(tmp_path).splitlines() == [
        f"{(a, b)}, {score}" for a, b, score in scores
    ]


def test_compaction_preserves_rows_in_fewer_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    log = AppendTable(spark, f"{tmp_path}/log", COUNT_SCHEMA)
    totals = UpsertTable(spark, f"{tmp_path}/totals", COUNT_SCHEMA, keys=["key"])
    batches = [[(None, 1), ("ab"[version % 2], version)] for version in range(5)]
    for version, rows in enumerate(batches):
        log.write(create_df(spark, rows, COUNT_SCHEMA), version)
        totals.accumulate(create_df(spark, rows, COUNT_SCHEMA), version)
    for before in range(6):
        assert_same_rows(
            log.read(before), [row for rows in batches[:before] for row in rows]
        )
    assert_same_rows(
        open_table(spark, totals.path).read(), [(None, 5), ("a", 6), ("b", 4)]
    )
    assert len({file.rsplit("/", 1)[0] for file in totals.read().inputFiles()}) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNT_SCHEMA, keys=["key"])
    table.write(create_df(spark, [("a", 1)], COUNT_SCHEMA), 0)
    with pytest.raises(PySparkException):
        table.write(spark.range(9).selectExpr("'a' AS key", "1 div (id - 8) AS n"), 1)
    assert table.next_version() == 1
    assert_same_rows(table.read(), [("a", 1)])
    table.write(create_df(spark, [("a", None)], COUNT_SCHEMA), 1)
    assert_same_rows(table.read(), [("a", None)])


def test_state_retention_is_bounded_and_resume_preserves_earlier_versions(
    spark, tmp_path
):
    def write_versions(versions):
        table = StateTable(spark, f"{tmp_path}/table", COUNT_SCHEMA)
        totals = VersionedCounters(spark, f"{tmp_path}/totals")
        for version in versions:
            df = table.read(before=version).union(spark.sql("SELECT 'a', 1"))
            table.write(
                df.selectExpr("max(key)", "sum(n)").toDF(*table.columns), version
            )
            assert totals.add(version, steps=1)["steps"] == version + 1
        return [
            sorted(int(p.stem[1:]) for p in state_dir.glob("v*"))
            for state_dir in tmp_path.iterdir()
        ]

    assert write_versions(range(10)) == [[6, 7, 8, 9]] * 2
    assert write_versions(range(9, 16)) == [[6, 7, 8, 12, 13, 14, 15]] * 2
    (tmp_path / "table" / "v00000016").mkdir()
    assert_same_rows(open_table(spark, f"{tmp_path}/table").read(), [("a", 16)])
    with pytest.raises(ValueError, match="another run has written it"):
        write_versions([0])
