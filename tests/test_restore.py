from dataclasses import replace

from tests.builders import (
    at,
    list_data_files,
    make_df,
    ids,
    delete_date_partition,
    march_date,
    make_silver_event,
)
from tests.compare import bag
from tierline.plans import layers
from tierline.plans.lake import BY_DAY
from tierline.plans.restore import restore_lost_days


def list_layer_files(lake) -> set[str]:
    return {
        f"{path}/{name}"
        for path in (lake.silver_path, lake.gold_path)
        for name in list_data_files(path)
    }


def test_each_data_loss_scenario_is_restored_or_reported(spark, lake):
    lake = replace(lake, event_layout=BY_DAY)
    events = [
        make_silver_event(f"{prefix}{day}", at(day), page=f"/{prefix}")
        for day in range(1, 9)
        for prefix in "ab"
    ]
    events += [
        make_silver_event("bad", at(6), country="fr"),
        make_silver_event("odd", at(7), platform=None),
    ]
    lake.bronze.overwrite(
        make_df(
            spark,
            [
                *events,
                make_silver_event(
                    "a3", at(3), dt=march_date(4), event_date=march_date(4)
                ),
            ],
        )
    )
    layers.silver_job(lake, lake.bronze.dates())
    layers.gold_job(lake, day_by_day=True)
    expected_silver_rows = [
        row for row in bag(lake.silver.read()) if march_date(5) not in row
    ]

    delete_date_partition(1, lake.gold_path)
    delete_date_partition(2, lake.silver_path, lake.gold_path)
    lake.silver.overwrite(make_df(spark, [events[4]]))
    delete_date_partition(5, lake.bronze_path, lake.silver_path)
    delete_date_partition(7, lake.silver_path)
    delete_date_partition(8, lake.bronze_path, lake.gold_path)
    files_before = list_layer_files(lake)
    assert [row[1:] for row in bag(restore_lost_days(lake).drop("gold_revenue"))] == [
        ("restored", 2, 2, 2, None),
        ("restored", 2, 2, 2, None),
        ("restored", 3, 3, 3, None),
        ("unchanged", 2, 2, 2, None),
        ("no_source", 0, 0, 2, None),
        ("unchanged", 3, 0, 0, "silver"),
        ("restored", 3, 3, 0, "gold"),
        ("no_source", 0, 2, 2, None),
    ]
    assert bag(
        lake.silver.read()
    ) == expected_silver_rows and files_before <= list_layer_files(lake)

    files_before = list_layer_files(lake)
    assert restore_lost_days(lake).filter("action = 'restored'").count() == 0
    assert list_layer_files(lake) == files_before
