from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    read_parquet_rows,
    get_input_folder,
    create_df,
)
from tillhouse.runtime import (
    checkpoint_root,
    run_concurrently,
    discarding_intermediates,
    materialize,
    scratch_folder,
)
from tillhouse.sources.database import read_database
from tillhouse.sources.readers import (
    FORMAT_OPTIONS,
    read_sources,
    read_table,
    table_path,
)
from tillhouse.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES

LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_rows_round_trip_in_each_file_format(
    spark, odd_shop, tmp_path, file_format
):
    for table in (PRODUCTS, CUSTOMERS):
        writer = read_table(spark, odd_shop, table).write.options(
            **FORMAT_OPTIONS[file_format], **LOSSLESS_CSV_OPTIONS
        )
        writer.save(table_path(tmp_path, table, file_format), file_format)
        assert_rows_equal(
            read_table(spark, tmp_path, table, file_format),
            read_parquet_rows(odd_shop, table),
        )


def test_jdbc_reads_are_partitioned_by_id_and_cast_to_schema(spark, odd_shop):
    """Use a stub database that returns amounts as doubles and timestamps as strings."""
    exported_dfs = read_sources(spark, odd_shop)
    read_options = {}
    source_casts = {
        "total_chf": F.col("total_chf").cast("double"),
        "created_at": F.col("created_at").cast("string"),
    }
    exported_dfs[ORDERS] = exported_dfs[ORDERS].withColumns(source_casts)
    db_tables = {
        table.name.removeprefix("shop_"): df for table, df in exported_dfs.items()
    }

    def fake_load(query=None, dbtable=None, **options):
        if query:
            return db_tables[query.split()[-1]].agg(F.min("id"), F.max("id"))
        read_options[dbtable] = options
        return db_tables[dbtable]

    sources = read_database(
        SimpleNamespace(read=SimpleNamespace(load=fake_load)),
        "jdbc:example",
        connections=4,
    )
    for table in SHOP_TABLES:
        assert sources[table].dtypes == create_df(spark, table, []).dtypes
    assert_rows_equal(sources[ORDERS], read_parquet_rows(odd_shop, ORDERS))
    partition_options = [
        read_options["orders"][key]
        for key in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    ]
    assert partition_options == ["id", -8, 2**62, 4]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir", root)
    assert scratch_folder(spark, "x").startswith(root)
    assert get_input_folder(materialize(spark.range(3))).parent == Path(
        urlparse(root).path
    )


def test_job_cleans_up_only_its_own_intermediates(spark):
    input_df = materialize(spark.range(3))
    with discarding_intermediates():
        intermediate_dfs = [
            materialize(input_df),
            *run_concurrently(spark, [lambda: materialize(input_df)]),
        ]
        assert all(get_input_folder(df).exists() for df in intermediate_dfs)
    assert not any(get_input_folder(df).exists() for df in intermediate_dfs)
    assert input_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
