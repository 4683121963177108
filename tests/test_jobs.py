"""Test the output of the review and loading jobs, and the CLI that runs them."""

import csv
import json
from collections import Counter

import pytest

from starsift import cli
from starsift.jobs import loading, reviews
from starsift.operators.explore import profile_partitions
from starsift.queries.reviews import TOP_BUSINESSES_SQL
from tests.helpers import assert_same_rows, read_report_text, run_sql, read_table_rows


@pytest.fixture
def table(awkward_folder):
    return lambda name: f"{awkward_folder}/{name}.parquet"


def test_summary_is_single_json_object_after_rerun(spark, table, tmp_path):
    reviews.summarise_reviews(spark, table("reviews"), str(tmp_path), year=2017, k=3)
    summary = reviews.summarise_reviews(spark, table("reviews"), str(tmp_path)).first()
    report = json.loads(read_report_text(tmp_path))
    assert list(report) == list(summary.asDict())
    assert list(report.values()) == json.loads(json.dumps(summary))


def test_rebalance_distributes_rows_evenly_and_preserves_top_businesses(
    spark, folder, tmp_path
):
    profiles = reviews.rebalance_reviews(
        spark, f"{folder}/reviews.parquet", str(tmp_path), 8
    )
    total = len(read_table_rows(folder, "reviews"))
    _, ranked = run_sql(folder, f"FROM ({TOP_BUSINESSES_SQL}) ORDER BY place")
    top_businesses = [row[:2] for row in ranked]
    for row in profiles.collect():
        assert (len(row.n_items), sum(row.n_items), row.n_total) == (
            row.n_partition,
            total,
            total,
        )
        assert row.top10_business == top_businesses
    report = json.loads(read_report_text(tmp_path))
    assert list(report) == ["default", "customized"]
    assert report["customized"]["n_items"] == pytest.approx([total / 8] * 8, abs=1)


def test_empty_partitions_are_profiled(spark):
    profile = profile_partitions(
        spark.range(0, 8, numPartitions=4).filter("id between 2 and 4")
    )
    assert_same_rows(profile, [(4, [0, 2, 1, 0], 3)])


def test_city_names_round_trip_through_csv_in_rank_order(
    spark, table, tmp_path, at_scale
):
    ranking = reviews.rank_cities(
        spark, table("reviews"), table("businesses"), str(tmp_path)
    )
    header, *lines = csv.reader(read_report_text(tmp_path).splitlines())
    expected = [
        [row.city or "", str(row.stars)] for row in ranking.orderBy("place").collect()
    ]
    assert (
        header == ["city", "stars"]
        and [line for line in lines if line != header] == expected
    )
    assert '\n"",' in read_report_text(tmp_path) and "\n," in read_report_text(tmp_path)


def test_unmatched_reviews_are_counted(spark, table, tmp_path):
    matched_df = reviews.locate_reviews(
        spark, table("reviews"), table("businesses"), str(tmp_path)
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {"n_reviews": 520, "n_unmatched": 520 - matched_df.count()}


@pytest.mark.parametrize(
    "job, lines, settings",
    [
        (loading.load_reviews, "json_lines", []),
        (loading.load_ratings, "rating_lines", []),
        (loading.load_points, "point_lines", [10]),
    ],
)
def test_every_line_is_loaded_or_quarantined(
    spark, table, tmp_path, job, lines, settings
):
    job(spark, table(lines), str(tmp_path), *settings)
    result = job(spark, table(lines), str(tmp_path), *settings)
    accepted, rejected = (
        result.filter(f"status = '{status}'") for status in ("ok", "rejected")
    )
    assert accepted.count() and rejected.count()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), accepted.drop("status"))
    raw = spark.read.parquet(table(lines)).join(rejected, "line_id", "left_semi")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), raw)


@pytest.mark.parametrize(
    "job, inputs",
    [
        (loading.merge_businesses, ["json_lines", "businesses"]),
        (loading.refresh_user_averages, ["reviews", "reviewers"]),
    ],
)
def test_upsert_is_idempotent(spark, folder, tmp_path, job, inputs):
    paths = [f"{folder}/{name}.parquet" for name in inputs]
    first, second = (job(spark, *paths, str(tmp_path)) for _ in range(2))
    assert_same_rows(first.drop("outcome"), second.drop("outcome"))
    before, after = (
        Counter(row.outcome for row in run.collect()) for run in (first, second)
    )
    assert before["inserted"] > 0
    assert after == {
        "kept": before["kept"],
        "updated": before["updated"] + before["inserted"],
    }


def test_cli_runs_batch_and_streaming_jobs(spark, table, tmp_path):
    cli.main(
        ["summarise-reviews", table("reviews"), f"{tmp_path}/summary", "--year", "2017"]
    )
    assert json.loads(read_report_text(tmp_path / "summary"))["n_review_2017"] > 0

    (tmp_path / "ids").mkdir()
    (tmp_path / "ids" / "first.txt").write_text("a\nb\na\n")
    paths = f"text:{tmp_path}/ids", f"{tmp_path}/out", f"{tmp_path}/state"
    cli.main(["track-flajolet-martin", *paths])
    _, *lines = read_report_text(tmp_path / "out").splitlines()
    assert [line.split(",")[1] for line in lines] == ["2"] * 3


def test_socket_source_creates_user_stream_with_trigger_interval(spark):
    """The stream is never started, so no connection is opened."""
    source = cli.open_feed(spark, "socket:localhost:9999", "user_stream", None, None)
    assert source.rows.isStreaming and source.interval == "10 seconds"
    assert source.rows.columns == ["seq", "ts", "user_id"]
    assert source.rows.select("seq.*").columns == ["timestamp", "place", "task"]


def test_cli_reports_task_failure_without_stack_trace(spark, tmp_path, capsys):
    # These files are intentionally corrupt.
    for name, content, reason in [
        ("reviews.json", '{"user_id": "a", "stars": }\n', "Malformed JSON line"),
        ("reviews.parquet", "PAR1 and nothing of a table", "is not a Parquet file"),
    ]:
        (tmp_path / name).write_text(content)
        with pytest.raises(SystemExit):
            cli.main(["summarise-reviews", f"{tmp_path}/{name}", f"{tmp_path}/out"])
        message = capsys.readouterr().err
        assert name in message and reason in message and "\tat " not in message


@pytest.mark.parametrize(
    "arguments, message",
    [
        (
            ["rebalance-reviews", "{data}", "{out}", "0"],
            "n_partitions must be at least 1",
        ),
        (["summarise-reviews", "{data}/reviews.parquet", "{data}"], "would replace"),
        (
            ["report-communities", "{data}", "{out}", "--stop", "x"],
            "stop must be one of",
        ),
        (["track-flajolet-martin", "{data}", "{out}", "{out}/state"], "would replace"),
        (["report-accuracy", "{out}-missing", "{out}"], "Expected one of ratings.*"),
        (
            ["track-user-groups", "text:{data}", "{out}", "{out}-state"],
            "holds bare user ids",
        ),
    ],
)
def test_cli_reports_invalid_arguments(
    spark, empty_folder, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [arg.format(data=empty_folder, out=tmp_path / "out") for arg in arguments]
        )
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
