import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    make_df,
    make_api_item,
    march_date,
    make_recorded_api,
    make_silver_event,
    write_batch,
)
from tests.compare import bag
from tierline import cli
from tierline.plans.releases import VersionedLake

A = "https://a.example"


@pytest.fixture(autouse=True)
def folders(monkeypatch, zone, lake):
    paths = (
        zone.path,
        lake.bronze_path,
        lake.silver_path,
        lake.gold_path,
        lake.state_path,
    )
    for (env_var, _), path in zip(cli.PATH_OPTIONS.values(), paths):
        monkeypatch.setenv(env_var, path)
    for env_var in (
        "PROCESS_DATE",
        "EVENTS_API_BASE_URL",
        "EVENTS_API_KEY",
        "TIERLINE_RELEASES_PATH",
    ):
        monkeypatch.delenv(env_var, raising=False)


def test_layer_commands_use_process_date_from_environment(
    zone, lake, monkeypatch, caplog
):
    write_batch(zone, 1, [make_api_item("a", coupon="c1")])
    write_batch(zone, 2, [make_api_item("b", 2), make_api_item("b", 2)])
    monkeypatch.setenv("PROCESS_DATE", "2025-03-01")
    assert [
        cli.main(command)
        for command in (["bronze", "--infer-fields"], ["silver"], ["gold"])
    ] == [0, 0, 0]
    assert bag(lake.gold.read().select("event_date", "events")) == [(march_date(1), 1)]
    assert lake.silver.read().first().coupon == "c1"

    assert cli.main(["bronze", "--process-date", "2025-03-02"]) == 1
    assert "- bronze_event_id_unique: failed_rows=1 details=None" in caplog.text
    assert cli.main(["refresh", "--process-date", "2025-03-09"]) == 1


def test_partially_failed_run_publishes_successful_dates_and_exits_nonzero(
    spark, lake, monkeypatch, capsys
):
    # Dummy API key for testing.
    monkeypatch.setenv("EVENTS_API_KEY", "made-up")
    api = make_recorded_api(spark, {(A, 1): [make_api_item("a")], (A, 2): 401})
    assert (
        cli.main(
            ["run", "--base-url", A, "--process-date", "2025-03-01..2025-03-02"], api
        )
        == 1
    )
    assert lake.gold.read().count() == 1
    assert [cli.main([command]) for command in ("resume", "compact", "status")] == [
        0,
        0,
        0,
    ]
    assert "failed_raw" in capsys.readouterr().out


def test_rollback_does_not_restore_erased_user(
    spark, zone, tmp_path, monkeypatch, capsys
):
    versioned_lake = VersionedLake(spark, str(tmp_path / "released"))
    requests_path = str(tmp_path / "requests.parquet")
    monkeypatch.setenv("TIERLINE_RELEASES_PATH", versioned_lake.path)
    write_batch(
        zone, 1, [make_api_item("gone", user_id="asks"), make_api_item("stays")]
    )
    write_batch(zone, 2, [make_api_item("gone too", 2, user_id="asks")])
    assert cli.main(["publish"]) == 0
    write_batch(zone, 2, [make_api_item("later", 3, user_id="asks")])
    assert cli.main(["publish", "--process-date", "2025-03-02"]) == 0

    pq.write_table(
        pa.table({"user_id": ["asks"], "requested_at": [at(3)]}), requests_path
    )
    assert cli.main(["erase", "--requests", requests_path]) == 0
    assert [
        cli.main(["rollback", "--to", release_number]) for release_number in ("9", "1")
    ] == [1, 0]
    assert capsys.readouterr().out.splitlines() == [
        "release 1",
        "release 2",
        "release 3",
    ]
    for layer in ("bronze", "silver"):
        remaining_df = spark.read.option("recursiveFileLookup", "true").parquet(
            f"{versioned_lake.path}/{layer}"
        )
        assert sorted(row.event_id for row in remaining_df.collect()) == [
            "later",
            "stays",
        ]
    for release_number, days in ((2, (1, 3)), (3, (1,))):
        gold_df = versioned_lake.read("gold", versioned_lake.release(release_number))
        assert bag(gold_df.select("event_date", "events")) == [
            (march_date(day), 1) for day in days
        ]


def test_repair_moves_events_to_correct_partition_and_expire_removes_old_events(
    spark, lake, capsys
):
    events = [
        make_silver_event("old", at(1)),
        make_silver_event("misfiled", at(9), event_date=march_date(8)),
    ]
    lake.silver.overwrite(make_df(spark, events))
    assert [
        cli.main(command)
        for command in (["repair"], ["gold"], ["expire", "--keep-days", "3"])
    ] == [0, 0, 0]
    assert capsys.readouterr().out.splitlines() == ["expired: 1", "kept: 1"]
    assert bag(lake.silver.read().select("event_id", "event_date")) == [
        ("misfiled", march_date(9))
    ]
    assert lake.gold.dates() == ["2025-03-01", "2025-03-09"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["extract", "--process-date", "2025-03-01", "--base-url", A],
        ["extract", "--base-url", A, "--key-on-executors"],
        ["erase"],
        ["expire", "--keep-days", "-1"],
        ["publish"],
        ["rollback", "--releases", "somewhere"],
        ["bronze", "--process-date", "yesterday"],
        ["bronze", "--process-date", "2025-03-02..2025-03-01"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
