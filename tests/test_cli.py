import pytest

from martwright import cli
from martwright.plans import catalog_marts_sql, search_sql, sessions_sql, streams_sql
from martwright.sinks.exports import write_csv
from martwright.sources.session_files import land_session_files
from martwright.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.root], spark
    )


def test_query_command_writes_result_to_parquet(spark, medium_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "longest_tracks",
                "--data",
                medium_dir,
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        medium_dir,
        catalog_marts_sql.LONGEST_TRACKS,
    )


def test_prices_are_loaded_and_forecast_in_separate_runs(spark, run, medium_dir):
    assert run("refresh-prices", "--data", medium_dir, "--day", "2025-05-09") == 0
    assert run("train-forecast") == 0
    assert run("publish-forecast") == 0
    assert (
        run("publish-forecast", "--periods", 3, "--conformal", "--database", "finance")
        == 0
    )
    fitted_count = (
        spark.table("finance.price_models").filter("status = 'fitted'").count()
    )
    assert spark.table("finance.price_forecasts").count() == 3 * fitted_count > 0


def test_job_exits_with_code_one_when_output_is_withheld(
    spark, run, warehouse, awkward_dir, tmp_path
):
    land_session_files(
        read_table(spark, awkward_dir, "session_csv_lines"), str(tmp_path / "landing")
    )
    assert run("ingest-sessions", "--landing", tmp_path / "landing") == 1
    assert_matches_sql(
        warehouse.read("session_summary").drop("published_on"),
        awkward_dir,
        sessions_sql.SESSION_INGEST,
    )
    assert [
        run("snapshot-sessions", "--day", day) for day in ("2025-05-10", "2025-05-14")
    ] == [0, 1]
    assert [
        run("repair-sessions"),
        run("snapshot-sessions", "--day", "2025-05-14"),
    ] == [0, 0]


def test_articles_are_indexed_and_searched_in_separate_runs(
    spark, run, awkward_dir, tmp_path, capsys
):
    write_csv(read_table(spark, awkward_dir, "articles"), str(tmp_path / "articles"))
    assert run("index-articles", "--landing", tmp_path / "articles") == 0
    assert run("search-articles", "--text", "ethics", "--k", 1) == 0
    assert "ethics, in AI" in capsys.readouterr().out


def test_upserted_articles_are_searchable(run, landing, capsys):
    (landing / "articles.csv").write_text(
        "seq,title,published_on\n1,Sourdough at home,2025-04-01\n"
    )
    assert run("index-articles", "--landing", landing, "--hashed") == 0
    (landing / "more.csv").write_text(
        "seq,title,published_on\n2,Mending a bicycle,2025-05-03\n"
    )
    assert run("upsert-articles", "--landing", landing, "--since", "2025-05-02") == 0
    assert run("search-articles", "--text", "bicycle", "sourdough", "--k", 1) == 0
    stdout = capsys.readouterr().out
    assert "Mending a bicycle" in stdout and "Sourdough at home" in stdout


@pytest.mark.parametrize("kind", ["postings", "codes"])
def test_vectors_are_upserted_indexed_changed_and_searched_in_separate_runs(
    run, warehouse, awkward_dir, kind
):
    assert (
        run("upsert-vectors", "--data", awkward_dir)
        == run("index-vectors", "--index", kind)
        == 0
    )
    assert (
        run("change-vectors", "--data", awkward_dir)
        == run("search-vectors", "--data", awkward_dir)
        == 0
    )
    assert_matches_sql(
        warehouse.read("posts").selectExpr("*", "true indexed"),
        awkward_dir,
        search_sql.VECTOR_DELETES,
    )
    search_results = warehouse.read("posts_answers")
    assert (
        search_results.count()
        == search_results.join(warehouse.read("posts"), "vector_id").count()
        > 0
    )


def test_stream_stops_after_processing_available_data(
    spark, run, warehouse, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "session_timestamp").write.parquet(
        str(tmp_path / "arrivals")
    )
    assert (
        run(
            "stream-table",
            "--stream",
            "hourly-sessions",
            "--arrivals",
            tmp_path / "arrivals",
        )
        == 0
    )
    assert_matches_sql(
        warehouse.read("session_hourly_counts"),
        awkward_dir,
        streams_sql.SESSION_HOURLY_COUNTS_STREAM,
    )


def test_plain_csv_files_are_loaded_and_queryable_through_view(run, tmp_path, capsys):
    (landing := tmp_path / "landing").mkdir()
    (landing / "user_session_channel.csv").write_text(
        "userId,sessionId,channel\n7,s1,newsletter\n"
    )
    (landing / "session_timestamp.csv").write_text(
        "sessionId,ts\ns1,2025-05-10 08:00:00\n"
    )
    assert run("publish-views") == 0
    assert run("ingest-sessions", "--landing", landing) == 1
    assert run("refresh-sessions", "--landing", landing, "--day", "2025-05-10") == 0
    assert run("extend-summary", "--day", "2025-05-10") == 0
    assert (
        run(
            "run-sql",
            "--sql",
            "SELECT * FROM stg_user_session_channel NATURAL JOIN session_summary_growing",
        )
        == 0
    )
    assert "newsletter" in capsys.readouterr().out


def test_unknown_artist_raises_for_single_name_and_is_reported_for_multiple(
    spark, run, warehouse, awkward_dir, capsys
):
    known_name = (
        read_table(spark, awkward_dir, "artist")
        .dropna(subset=["artist_id", "name"])
        .first()
        .name
    )
    with pytest.raises(LookupError):
        run("load-discography-by-name", "--data", awkward_dir, "--names", "Nobody")
    assert warehouse.tables() == []
    assert (
        run(
            "load-discography-by-name",
            "--data",
            awkward_dir,
            "--names",
            "Nobody",
            known_name,
        )
        == 0
    )
    assert capsys.readouterr().out.count("unknown") == 1
