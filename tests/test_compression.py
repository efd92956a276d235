"""Tests for compression of the files written by large merges."""

import gzip
from pathlib import Path

import pytest

from hourmesh.config import AIR_QUALITY
from hourmesh.storage.warehouse import to_csv_names
from tests.builders import INF, fact, loads, values


@pytest.fixture
def little_plain_csv(spark):
    """Lower the size threshold so that a few dozen rows trigger CSV compression."""
    spark.conf.set("spark.hourmesh.plainCsvBytes", "5000")
    yield
    spark.conf.unset("spark.hourmesh.plainCsvBytes")


def list_data_files(table) -> list[Path]:
    folders = table.latest().folders.values()
    return [
        file
        for folder in folders
        for file in sorted(Path(table.path, folder).glob("part-*"))
    ]


def test_dataset_is_gzipped_from_first_large_merge_onward(
    spark, warehouse, little_plain_csv
):
    dataset = warehouse.dataset(AIR_QUALITY)

    def upsert_and_get_suffixes(*rows: dict) -> set[str]:
        dataset.upsert_ranked(to_csv_names(loads(spark, rows, AIR_QUALITY)))
        return {file.suffix for file in list_data_files(dataset)}

    assert upsert_and_get_suffixes(fact(0, pm10=INF)) == {".csv"}
    assert upsert_and_get_suffixes(
        *(fact(n, pm10=n / 8) for n in range(200, 0, -1))
    ) == {".gz"}
    texts = [
        gzip.decompress(file.read_bytes()).decode() for file in list_data_files(dataset)
    ]
    assert all(text.startswith("cell_id,src_lat,src_lon,time,pm10,") for text in texts)
    cell_ids = [
        int(line.split(",")[0]) for text in texts for line in text.splitlines()[1:]
    ]
    assert cell_ids == list(range(201))
    assert 3 * sum(file.stat().st_size for file in list_data_files(dataset)) < sum(
        map(len, texts)
    )

    assert upsert_and_get_suffixes(fact(201, pm10=0.0, insertion_id="two\nlines")) == {
        ".gz"
    }
    assert values(dataset.read(), "pm10") == [(n / 8,) for n in range(201)] + [(INF,)]
    assert values(dataset.read().filter("cell_id = 201"), "insertion_id") == [
        ("two\nlines",)
    ]
