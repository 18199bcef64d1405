"""Cast raw string columns to declared or inferred types."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions import cells

CellReader = Callable[[str], Column]

# Inferable types, from narrowest to widest. Each can hold all values of the preceding types.
INFERRED_TYPES = ("bigint", "double", "string")


def select_with_barrier(
    df: DataFrame, columns: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Select expensive ``columns`` behind an optimizer barrier, evaluating each once per row.

    Predicate pushdown inlines projected expressions into the filter, which would parse a cell
    again for every reference. A generator blocks that pushdown, so apply any filters that should
    reach the scan before calling this.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(F.inline(F.array(values)), *keep)


def read_declared(
    raw_df: DataFrame, readers: Mapping[str, CellReader], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each column in ``readers`` with its reader and append ``keep`` columns unchanged."""
    return select_with_barrier(
        raw_df, {name: read(name) for name, read in readers.items()}, keep
    )


def nullify_missing(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in a DataFrame of string columns."""
    return raw_df.select(*[cells.text(name).alias(name) for name in raw_df.columns])


def inferred_type(name: str) -> Column:
    """Aggregate a raw column to the narrowest type that fits its values, or null if it has none."""
    cell = F.col(cells.quoted(name))
    # Infinity is the only number that starts with a letter, so most text can skip the regexes.
    may_be_number = (cell < "A") | cell.startswith("i") | cell.startswith("I")
    type_index = (
        F.when(may_be_number & cell.rlike(cells.INTEGER_PATTERN), 0)
        .when(may_be_number & cells.is_number(cell), 1)
        .when(cells.text(name).isNotNull(), 2)
    )
    return F.get(F.expr(f"array{INFERRED_TYPES}"), F.max(type_index))


def infer_numeric_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each all-numeric raw column in a single pass over all rows."""
    types = df.agg(*map(inferred_type, df.columns)).first()
    return {
        name: dtype
        for name, dtype in zip(df.columns, types)
        if dtype in ("bigint", "double")
    }


def _cast(name: str, data_type: str) -> Column:
    return F.expr(f"try_cast({cells.quoted(name)} AS {data_type})")


def read_inferred(raw_df: DataFrame, as_text: Collection[str] = ()) -> DataFrame:
    """Cast columns to their inferred types, except ``as_text`` (for codes such as ``01``)."""
    text_df = nullify_missing(raw_df)
    types = infer_numeric_types(raw_df.drop(*as_text))
    columns = [
        _cast(name, types.get(name, "string")).alias(name) for name in raw_df.columns
    ]
    return text_df.select(*columns)


def distinct_by_value(
    raw_df: DataFrame,
    spelled: Collection[str] = (),
    copies: str | None = None,
    least_of: Collection[str] = (),
) -> DataFrame:
    """Deduplicate a DataFrame of strings, comparing all-numeric columns by numeric value.

    For example, ``12`` equals ``12.0`` unless the column also contains non-numeric text. Numeric
    columns are returned as numbers, except those in ``spelled``, which keep one of their original
    strings. If ``copies`` is given, a column of that name counts the input rows per distinct row.
    Columns in ``least_of`` are excluded from the deduplication key and aggregated with ``min``.
    """
    text_df = nullify_missing(raw_df)
    types = infer_numeric_types(raw_df.drop(*least_of))
    keys = []
    aggregates = [F.count("*").alias("_copies")]
    columns = []
    for index, name in enumerate(text_df.columns):
        source = f"_key_{index}"
        if name not in least_of:
            keys.append(_cast(name, types.get(name, "string")).alias(source))
        if name in least_of or (name in types and name in spelled):
            source = f"_spelling_{index}"
            aggregates.append(F.min(cells.quoted(name)).alias(source))
        columns.append(f"{source} AS {cells.quoted(name)}")
    if copies:
        columns.append(f"_copies AS {cells.quoted(copies)}")
    return text_df.groupBy(*keys).agg(*aggregates).selectExpr(*columns)
