"""The source tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.sources.files import read_first_and_last_file_columns
from lintel.sources.tables import Table

QUESTION_LIST_SCHEMA = "array<struct<js_path:string,question_num:string,with_remark:boolean,is_open_question:boolean>>"

SCHEMAS = {
    "estates": "centaest string, cestcode string, c_estate string, e_estate string",
    "buildings": (
        "centabldg string, centaest string, cblgcode string, c_property string, e_property string, "
        "c_phase string, e_phase string"
    ),
    "units": (
        "cuntcode string, centabldg string, y_axis string, x_axis string, status_category smallint, "
        "status_category_name string"
    ),
    "building_hma": (
        "centaest string, centabldg string, hma_code string, hma string, street string, district string, "
        "terr string, entered_at timestamp_ntz"
    ),
    "surveys": f"survey_id string, title string, questions {QUESTION_LIST_SCHEMA}",
    "survey_staff": "staff_no string, has_answered boolean, division string, grade string",
    "survey_answers": "answer_id bigint, survey_id string, create_date date, answer_js string",
    "agent_records": (
        "cuntcode string, kind string, agent_no string, signed_at timestamp_ntz, is_exclusive boolean, "
        "entered_at timestamp_ntz"
    ),
    "posts": (
        "report_id bigint, ad_id bigint, cuntcode string, centabldg string, agent_no string, "
        "segment string, channel string, price bigint, ts timestamp_ntz, hits bigint, "
        "received_at timestamp_ntz"
    ),
    "menus": "menu_id bigint, video_date date",
    "videos": (
        "video_id string, menu_id bigint, video_type int, video_code string, video_title string, "
        "video_description string, shoot_date timestamp_ntz"
    ),
    "correction_books": "file_name string, received_at timestamp_ntz, content binary",
}


class MissingColumnError(ValueError):
    """Raised when a source does not have its declared columns."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, a file or a directory, with its declared schema.

    A version of the table published to the same directory takes precedence, so a job whose target
    is its source updates the table in place. A missing declared column raises ``MissingColumnError``;
    Spark would otherwise fill it with nulls.
    """
    table = Table(spark, f"{source}/{name}")
    schema = StructType.fromDDL(SCHEMAS[name])
    if table.exists():
        df = table.read()
        _require_columns(table.path, df.columns, schema)
        return df.to(schema)
    return read_files(spark, f"{source}/{name}.parquet", name)


def read_files(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of source table ``name``. The first and last files must have every column."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(location)
    for path, columns in read_first_and_last_file_columns(df).items():
        _require_columns(path, columns, schema)
    return df


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order given."""
    return [read_table(spark, source, name) for name in names]


def apply_schema_by_position(df: DataFrame, schema: str) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. Raise ``MissingColumnError`` if the counts differ."""
    struct_type = StructType.fromDDL(schema)
    if len(df.columns) != len(struct_type):
        raise MissingColumnError(
            f"Expected the {len(struct_type)} columns {struct_type.names}, but found {df.columns}"
        )
    return df.toDF(*struct_type.names).select(
        *(F.col(field.name).cast(field.dataType) for field in struct_type)
    )


def _require_columns(path: str, columns: list[str], schema: StructType) -> None:
    if missing := sorted(set(schema.names) - {name.lower() for name in columns}):
        raise MissingColumnError(
            f"{path} lacks the columns {missing}; it has {columns}"
        )
