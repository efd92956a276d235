from dataclasses import replace
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmesh.config import AIR_QUALITY, DATA_TYPES
from hourmesh.schemas import LINEAGE_COLUMNS
from hourmesh.storage.files import Folder, numbered_filename
from hourmesh.storage.table import Table
from hourmesh.storage.warehouse import to_csv_names
from tests.builders import DAY, INF, at, fact, make_df, loads, values


def air(spark, *rows):
    return loads(spark, rows, AIR_QUALITY).drop("load_id")


def test_upsert_rewrites_only_affected_day_partitions(spark, warehouse):
    table = warehouse.facts(AIR_QUALITY)
    before = table.upsert(air(spark, fact(hour=23, pm10=1.0), fact(hour=24, pm10=2.0)))
    after = table.upsert(
        air(spark, fact(hour=24, pm10=3.0), fact(2, hour=25, pm10=4.0))
    )
    unchanged, rewritten = (f"historical_2024-06-0{day}~min~max" for day in (1, 2))
    assert after.folders[unchanged] == before.folders[unchanged]
    assert warehouse.unused_folders() == [f"{table.path}/{before.folders[rewritten]}"]
    assert values(table.read(), "pm10") == [(1,), (3,), (4,)]
    assert values(table.read(version=before), "pm10") == [(1,), (2,)]
    assert values(warehouse.facts_between(AIR_QUALITY, DAY, DAY), "pm10") == [(1,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.facts(AIR_QUALITY)
    before = table.upsert(air(spark, fact(pm10=1.0)))
    df = air(spark, *[fact(cell_id) for cell_id in range(9)]).repartition(3)
    failing_df = df.withColumn(
        "pm10", F.expr("if(cell_id = 8, raise_error('lost'), float(2))")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert table.latest() == before
    assert values(table.read(), "pm10") == [(1,)]


def test_empty_upsert_and_create_on_existing_table_are_noops(spark, warehouse):
    table = warehouse.facts(AIR_QUALITY)
    assert not table.exists()
    assert table.read().count() == 0
    before = table.upsert(air(spark, fact()))
    table.upsert(air(spark))
    table.create()
    assert table.latest() == before


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second")
    assert (folder.names("*.json"), folder.read("1.json")) == (["1.json"], "first")


@pytest.mark.parametrize("gap", ["\r\n", "\r", " "])
def test_csv_round_trip_preserves_values(spark, tmp_path, gap):
    schema = StructType.fromDDL("k int, text string, number float, moment timestamp")
    texts = [
        None,
        "",
        " padded ",
        'a "quote',
        "a,b",
        f"two{gap}rows",
        "back\\",
        "007",
        "NA",
        "Ś'ä",
    ]
    numbers = [None, 0.1, -0.0, INF, -INF, 1e-45, 3.4028235e38, 1 / 3, 16777217.0, 2.5]
    timestamps = [None, *(at(n) + timedelta(microseconds=n) for n in range(9))]
    df = make_df(spark, schema, zip(range(10), texts, numbers, timestamps))
    table = Table(spark, str(tmp_path), schema, ["k"], file_format="csv")
    assert table.write(df).has_line_breaks == (gap != " ")
    assert values(table.read()) == values(df)


def test_csv_dataset_has_headers_and_is_sorted_across_files(
    spark, warehouse, many_partitions
):
    dataset = warehouse.dataset(AIR_QUALITY)
    rows = [fact(cell_id, hour) for hour in (30, 2, 11) for cell_id in range(20, 0, -1)]
    (folder,) = dataset.upsert_ranked(to_csv_names(air(spark, *rows))).folders.values()
    files = [
        path.read_text().split()
        for path in sorted(Path(dataset.path, folder).glob("*.csv"))
    ]
    assert len(files) > 1
    assert all(
        lines[0].startswith("cell_id,src_lat,src_lon,time,pm10,") for lines in files
    )
    csv_rows = [line.split(",") for lines in files for line in lines[1:]]
    sort_keys = [(int(row[0]), row[3]) for row in csv_rows]
    assert len(sort_keys) == 60
    assert sort_keys == sorted(sort_keys)


def test_dataset_schema_evolution_merges_columns_by_name(spark, warehouse):
    old_dataset = warehouse.dataset(replace(AIR_QUALITY, variables=("pm10", "dust")))
    new_dataset = warehouse.dataset(replace(AIR_QUALITY, variables=("ozone", "pm10")))
    old_dataset.write(
        to_csv_names(air(spark, fact(1, pm10=1.0, dust=2.0), fact(2, dust=3.0)))
    )
    incoming_df = to_csv_names(air(spark, fact(2, pm10=4.0, ozone=5.0)))
    new_dataset.upsert_ranked(incoming_df.select(*new_dataset.schema.names))
    assert tuple(new_dataset.read().columns[4:]) == (
        "pm10",
        "dust",
        "ozone",
        *LINEAGE_COLUMNS,
    )
    assert values(new_dataset.read(), "cell_id", "pm10", "dust", "ozone") == [
        (1, 1, 2, None),
        (2, 4, None, 5),
    ]


def test_fact_table_schema_evolution_adds_but_never_drops_columns(spark, warehouse):
    narrow_table = warehouse.facts(replace(AIR_QUALITY, variables=("pm10",)))
    narrow_table.write(air(spark, fact(hour=0, pm10=1.0)))
    warehouse.facts(AIR_QUALITY).upsert(air(spark, fact(hour=24, pm10=2.0, ozone=3.0)))
    narrow_table.write(air(spark, fact(hour=48, pm10=4.0)))
    stored_df = warehouse.sql("SELECT pm10, ozone FROM air_quality")
    assert values(stored_df) == [(1, None), (2, 3), (4, None)]


def test_small_historical_load_does_not_rewrite_other_zones_or_forecasts(
    spark, warehouse, small_zones
):
    table = warehouse.facts(AIR_QUALITY)
    keys = product(range(900), (0, 1), DATA_TYPES)
    rows = [
        fact(cell_id, hour, kind=kind, pm10=cell_id / 7 + hour)
        for cell_id, hour, kind in keys
    ]
    table.upsert(air(spark, *rows))
    split_version = table.upsert(air(spark, fact(0, pm10=-1.0)))
    files_before = set(table.read().inputFiles())
    table.upsert(air(spark, fact(450, pm10=-2.0), fact(450, 2, pm10=-3.0)))

    rewritten_df = spark.read.parquet(*set(table.read().inputFiles()) - files_before)
    assert len(split_version.cuts) >= 3 and rewritten_df.count() < 1800 / 3
    assert set(values(rewritten_df, "data_type")) == {("historical",)}
    assert table.read().count() == len(rows) + 1
    assert values(table.read().filter("pm10 < 0"), "cell_id") == [(0,), (450,), (450,)]
    table.write(air(spark, fact(5)))
    counts_df = table.read().groupBy("data_type").count()
    assert values(counts_df) == [("forecast", 1800), ("historical", 1)]


def test_sql_prunes_partitions_by_data_type_and_day(spark, warehouse):
    table = warehouse.facts(AIR_QUALITY)
    rows = [
        fact(hour=hour, kind=kind, pm10=1.0 + hour)
        for hour in (0, 24)
        for kind in DATA_TYPES
    ]
    for partition, folder in table.upsert(air(spark, *rows)).folders.items():
        if not partition.startswith("forecast_2024-06-02"):
            for file in Path(table.path, folder).glob("*.parquet"):
                file.write_text(
                    "corrupted on purpose, so that reading it fails the test"
                )
    predicate = "data_type = 'forecast' AND local_day = DATE '2024-06-02'"
    assert values(
        warehouse.sql(f"SELECT pm10 FROM air_quality_by_day WHERE {predicate}")
    ) == [(25,)]
    assert spark.table("air_quality").dtypes == table.read().dtypes


def test_sql_preserves_nonstandard_data_type_values(spark, warehouse):
    kinds = ["Forecast", "a/b~c", "forecast", "other"]
    warehouse.facts(AIR_QUALITY).upsert(
        air(spark, *(fact(kind=kind) for kind in kinds))
    )
    assert values(warehouse.sql("SELECT data_type FROM air_quality")) == list(
        zip(kinds)
    )


def test_small_load_rewrites_only_affected_dataset_range(spark, warehouse, small_zones):
    dataset = warehouse.dataset(AIR_QUALITY)
    dataset.upsert_ranked(
        to_csv_names(air(spark, *(fact(cell_id) for cell_id in range(300))))
    )
    before = dataset.upsert_ranked(to_csv_names(air(spark, fact(-5))))
    after = dataset.upsert_ranked(to_csv_names(air(spark, fact(150, pm10=1.0))))
    assert (
        len(before.folders) > 4
        and len(before.folders.items() - after.folders.items()) == 1
    )
    folders = [Path(dataset.path, folder) for folder in after.folders.values()]
    files = [file for folder in folders for file in sorted(folder.glob("*.csv"))]
    cell_ids = [
        int(line.split(",")[0])
        for file in files
        for line in file.read_text().split()[1:]
    ]
    assert cell_ids == [-5, *range(300)]
    assert dataset.write(to_csv_names(air(spark))).folders == {}


def test_finds_last_file_number_without_listing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(12):
        assert folder.last_number() == number
        folder.publish(numbered_filename(number + 1), "")
