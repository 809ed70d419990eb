import json
import runpy

import pytest

from orelake.cli import available_queries, main
from orelake.entities import ORDERS
from orelake.schemas import SOURCE_REGISTRY
from tests.building import list_data_files, write_landing_files, create_df
from tests.catalog import REFERENCE_SQL
from tests.comparing import collect_sorted_rows

HEADER = ",".join(ORDERS.fields)


@pytest.fixture
def settings(lake, tmp_path):
    write_landing_files(tmp_path, {"lake.json": json.dumps({"root": str(tmp_path)})})
    return str(tmp_path / "lake.json")


def test_ingest_loads_valid_sources_once_and_reports_failures(spark, lake, settings):
    spark.range(3).write.parquet(lake.path("raw", "typed"))
    formats = {"typed": "parquet", "sheets": "xlsx"}
    sources = [
        (name, "orders", source_format, None, "id", ["id"], True)
        for name, source_format in formats.items()
    ]
    registry_path = lake.path("control", "registry")
    create_df(spark, SOURCE_REGISTRY, sources).write.parquet(registry_path)
    for _ in range(2):
        with pytest.raises(SystemExit, match="Some sources failed"):
            main(["ingest", settings, registry_path])
    loaded_df = spark.read.parquet(lake.path("bronze", "typed"))
    assert collect_sorted_rows(loaded_df.select("id")) == [(0,), (1,), (2,)]


def test_optimize_compacts_and_clusters_any_parquet_directory(spark, tmp_path, capsys):
    path = str(tmp_path / "table")
    ids_df = spark.range(40, numPartitions=4)
    df = ids_df.selectExpr("id", "id * 7 % 5 AS other", "string(id % 2) AS part")
    df.write.partitionBy("part").parquet(path)
    main(["optimize", path])
    assert len(list_data_files(path)) == 2
    main(["optimize", path, "--cluster-by", "id", "other"])
    assert collect_sorted_rows(
        spark.read.schema(df.schema).parquet(path)
    ) == collect_sorted_rows(df)

    main(["expired", path, "--hours", "0"])
    assert capsys.readouterr().out.count("/_history/") == 2


def test_query_command_writes_result_of_named_query(
    spark, odd_dir, tmp_path, monkeypatch
):
    output_path = str(tmp_path / "result")
    command = ["orelake", "query", "top_customers", odd_dir, "--output", output_path]
    monkeypatch.setattr("sys.argv", command)
    runpy.run_module("orelake")
    assert (
        spark.read.parquet(output_path).filter("place = 1").first().customer_id
        == "CU-00000000"
    )
    assert set(REFERENCE_SQL) < set(available_queries().values())


def test_commands_report_missing_database_or_table(spark, settings, tmp_path):
    with pytest.raises(SystemExit, match="names no serving database"):
        main(["serve", settings])
    with pytest.raises(SystemExit, match="There is no table"):
        main(["optimize", str(tmp_path / "absent")])
