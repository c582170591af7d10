"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit
from pyspark.sql.types import StructType

from tillhouse.functions import quoted


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def in_fold(id_column: str, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(named(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def unpack_struct(df: DataFrame, struct: Column, schema_ddl: str) -> DataFrame:
    """Add the struct fields listed in ``schema_ddl`` as top-level columns, overwriting any with the same names."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema_ddl).names}
    )
