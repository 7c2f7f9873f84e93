"""Tests that raw tables are read consistently across source types."""

import duckdb
import pytest

from reviewdesk import Tables
from reviewdesk.sources.schemas import SCHEMAS, STAFF, InvalidTableError
from reviewdesk.sources.tables import table_path
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, at, collect_rows


def test_csv_dumps_match_parquet_tables(spark, make_tables, tmp_path):
    input_dir = make_tables(**generate_edge_case_tables())
    parquet_tables = Tables.from_parquet(spark, input_dir)
    csv_tables = Tables.from_csv(spark, tmp_path)
    for table, schema in SCHEMAS.items():
        parquet_glob = f"{table_path(input_dir, table)}/*.parquet"
        duckdb.sql(f"COPY (FROM '{parquet_glob}') TO '{tmp_path}/{table}.csv' (HEADER)")
        assert csv_tables[table].schema == schema
        assert_same_rows(
            collect_rows(csv_tables[table]), collect_rows(parquet_tables[table])
        )


def test_catalog_columns_are_renamed_cast_and_pruned_to_declared_schema(spark):
    spark.sql(
        """SELECT 2L AS `order`, 'a' AS query_question_uuid, 'b' AS document_question_uuid,
                  '1' AS relevance, 'unused' AS voter"""
    ).createOrReplaceGlobalTempView("cms_job_duplicate")
    assert collect_rows(Tables.from_catalog(spark, "global_temp").votes) == [
        ("a", "b", 1, 2)
    ]


@pytest.mark.parametrize(
    ("value", "utc"),
    [
        ("TIMESTAMP '2021-11-07 06:30:00.000001Z'", "2021-11-07 06:30:00.000001"),
        ("'2022-03-07 00:00:00.5+03'", "2022-03-06 21:00:00.5"),
        ("'2022-03-13 02:30:00'", "2022-03-13 02:30"),
        ("'2022-03-07'", "2022-03-07"),
    ],
)
def test_timestamps_are_normalized_to_utc_regardless_of_session_time_zone(
    spark, value, utc
):
    staff_df = spark.sql(f"SELECT 's1', 'ann', 'admin', {value}, NULL").toDF(
        *SCHEMAS[STAFF].names
    )
    assert collect_rows(
        Tables.from_reader(lambda table: staff_df).staff, "created_at"
    ) == [(at(utc),)]


def test_missing_column_is_reported_by_name(spark):
    with pytest.raises(InvalidTableError, match="cms_user: column uuid is missing"):
        Tables.from_reader(lambda table: spark.range(1))[STAFF]
