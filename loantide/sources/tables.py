"""Schemas and readers for the staged Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loantide.runtime import create_small_dataframe
from loantide.scope import STATES

_OBSERVATION_SCHEMA = "series_id string, obs_date date, obs_value double"

SCHEMAS = {
    "news_records": (
        "record_id bigint, file_date date, arrived_at timestamp_ntz, date_text string, "
        "numarts int, counts string, themes string, locations string, persons string, "
        "organizations string, tone string, eventids string, sources string, sourceurls string"
    ),
    "news_lines": "file_name string, line_no bigint, line_text string, arrived_at timestamp_ntz",
    "loans": (
        "loan_id bigint, cohort string, loan_amnt double, term string, int_rate string, "
        "installment double, grade string, sub_grade string, emp_length string, "
        "annual_inc double, issue_d string, loan_status string, title string, addr_state string, "
        "dti double, earliest_cr_line string, inq_last_6mths double, open_acc double, "
        "revol_bal double, revol_util string, total_acc double, last_pymnt_d string, "
        "next_pymnt_d string"
    ),
    "loan_lines": "file_name string, line_no bigint, line_text string",
    "source_archives": (
        "archive_id bigint, archive_name string, fetched_at timestamp_ntz, payload binary"
    ),
    "study_states": "state_code string",
    "study_areas": "area_code string, state_code string",
    "state_series": _OBSERVATION_SCHEMA,
    "area_series": _OBSERVATION_SCHEMA,
    "series_revisions": f"{_OBSERVATION_SCHEMA}, fetched_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_staged(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from `path` using the declared schema for the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the staged table `name` from `data_dir`."""
    return read_staged(spark, table_path(data_dir, name), name)


def build_state_dimension(
    spark: SparkSession, codes: Iterable[str] = STATES
) -> DataFrame:
    """Build the `study_states` dimension table from deduplicated postal codes."""
    return create_small_dataframe(
        spark, [(code,) for code in dict.fromkeys(codes)], SCHEMAS["study_states"]
    )
