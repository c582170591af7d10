"""Define and evaluate column validation rules. Nulls fail only not-null rules; strings are compared exactly."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, explode

from tillhouse.functions import sql_literal, quoted
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import find_duplicate_values, union_all
from tillhouse.session import create_small_df


@dataclass(frozen=True)
class Rule:
    """A named constraint on one column.

    A row violates the rule if it matches the SQL predicate ``suspect``, unless ``about_repeats`` is set and
    the row's value is unique, or ``parent`` (table and column) is set and contains the value.
    """

    name: str
    column: str
    suspect: str
    about_repeats: bool = False
    parent: tuple[str, str] | None = None


RulesByTable = Mapping[str, Sequence[Rule]]


def not_null(column: str, name: str = "not_null") -> Rule:
    """Build a rule that rejects null values."""
    return Rule(name, column, f"{quoted(column)} IS NULL")


def unique(column: str, name: str = "unique") -> Rule:
    """Build a rule that rejects duplicate values."""
    return Rule(name, column, _not_null_condition(column), about_repeats=True)


def accepted_values(
    column: str, values: Collection, name: str = "accepted_values"
) -> Rule:
    """Build a rule that restricts a column to ``values``. A type mismatch fails the rule instead of the job."""
    allowed = [value for value in values if value is not None]
    if not allowed:
        return Rule(name, column, _not_null_condition(column))
    sql_type = "string" if isinstance(allowed[0], str) else "double"
    is_allowed = f"try_cast({quoted(column)} AS {sql_type}) IN ({', '.join(f'{sql_type}({sql_literal(v)})' for v in allowed)})"
    return Rule(
        name, column, f"{_not_null_condition(column)} AND ({is_allowed}) IS NOT TRUE"
    )


def at_least(column: str, minimum: float, name: str = "at_least") -> Rule:
    """Build a rule that rejects numbers below ``minimum``. Non-numeric strings need a separate rule."""
    return Rule(
        name, column, f"try_cast({quoted(column)} AS double) < {sql_literal(minimum)}"
    )


def relationship(
    column: str, parent_table: str, parent_column: str | None = None
) -> Rule:
    """Build a foreign key rule that references ``parent_table``. ``parent_column`` defaults to ``column``."""
    return Rule(
        "relationships",
        column,
        _not_null_condition(column),
        parent=(parent_table, parent_column or column),
    )


def only(rules: RulesByTable, name: str) -> RulesByTable:
    """Filter rules by name, omitting tables with no matching rules."""
    filtered = {
        table: [rule for rule in table_rules if rule.name == name]
        for table, table_rules in rules.items()
    }
    return {
        table: table_rules for table, table_rules in filtered.items() if table_rules
    }


def find_failing_values(
    tables: Mapping[str, DataFrame], rules: RulesByTable
) -> DataFrame:
    """Return one row per rule and distinct failing value.

    The columns are ``table_name``, ``column_name``, ``check_name``, ``value`` (as a string) and ``n_records``.
    """
    # Safe to broadcast: the lookup table has one row per rule.
    return (
        _count_violations(tables, rules)
        .join(broadcast(_build_rule_lookup(tables, rules)), "rule_no")
        .drop("rule_no")
    )


def count_failures(tables: Mapping[str, DataFrame], rules: RulesByTable) -> DataFrame:
    """Count the distinct failing values (``n_values``) and failing rows (``n_records``) for every rule."""
    failure_counts = (
        _count_violations(tables, rules)
        .groupBy("rule_no")
        .agg(count("*").alias("n_values"), F.sum("n_records").alias("n_records"))
    )
    # Safe to broadcast: the failure counts have at most one row per rule.
    return (
        _build_rule_lookup(tables, rules)
        .join(broadcast(failure_counts), "rule_no", "left")
        .drop("rule_no")
        .fillna(0)
    )


def with_broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``broken_rules`` column with the zero-based indices of the ``rules`` that each row violates."""
    joined_df, violation_exprs = df, []
    for index, rule in enumerate(rules):
        if rule.parent:
            raise ValueError("a relationship needs its parent table; use orphans")
        predicate = rule.suspect
        if rule.about_repeats:
            count_column = f"_repeats_{index}"
            joined_df = skew_safe_join(
                joined_df,
                find_duplicate_values(df, rule.column, count_column),
                rule.column,
                "left",
            )
            predicate = f"({predicate}) AND {count_column} IS NOT NULL"
        violation_exprs.append(f"if({predicate}, {index}, NULL)")
    return joined_df.selectExpr(
        *map(quoted, df.columns),
        f"array_compact(array({', '.join(violation_exprs)})) AS broken_rules",
    )


def find_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each failing row once per violated rule, with that rule's ``check_name`` and ``column_name``."""
    exploded_df = with_broken_rules(df, rules).withColumn(
        "_rule", explode("broken_rules")
    )
    return exploded_df.selectExpr(
        *map(quoted, df.columns),
        f"array({', '.join(sql_literal(rule.name) for rule in rules)})[_rule] AS check_name",
        f"array({', '.join(sql_literal(rule.column) for rule in rules)})[_rule] AS column_name",
    )


def find_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key in ``column`` has no matching parent row."""
    parent_keys = parent_df.select(col(parent_column).alias(column)).distinct()
    return skew_safe_join(
        child_df.where(_not_null_condition(column)), parent_keys, column, "left_anti"
    )


def _not_null_condition(column: str) -> str:
    return f"{quoted(column)} IS NOT NULL"


def _enumerate_rules(rules: RulesByTable) -> list[tuple[int, str, Rule]]:
    flattened = [
        (table, rule) for table, table_rules in rules.items() for rule in table_rules
    ]
    return [(rule_id, table, rule) for rule_id, (table, rule) in enumerate(flattened)]


def _build_rule_lookup(
    tables: Mapping[str, DataFrame], rules: RulesByTable
) -> DataFrame:
    return create_small_df(
        tables[next(iter(rules))].sparkSession,
        [
            (rule_id, table, rule.column, rule.name)
            for rule_id, table, rule in _enumerate_rules(rules)
        ],
        "rule_no int, table_name string, column_name string, check_name string",
    )


def _count_violations(
    tables: Mapping[str, DataFrame], rules: RulesByTable
) -> DataFrame:
    """Count rows per rule and failing value, using one scan per table and one shuffle for all rules.

    Each table emits candidate violations for its own rules, and parent keys for the rules that reference
    it, both tagged with the rule ID. Counts are pre-aggregated map-side, so hot keys do not cause skew.
    """
    entries_by_table: dict[str, list[str]] = defaultdict(list)
    uniqueness_rule_ids = []
    for rule_id, table, rule in _enumerate_rules(rules):
        entries_by_table[table].append(
            f"{rule_id}, {rule.suspect}, string({quoted(rule.column)}), false"
        )
        if rule.parent:
            parent_table, parent_key = rule.parent
            entries_by_table[parent_table].append(
                f"{rule_id}, {_not_null_condition(parent_key)}, string({quoted(parent_key)}), true"
            )
        if rule.about_repeats:
            uniqueness_rule_ids.append(rule_id)

    unpivoted_df = union_all(
        tables[table].selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (rule_no, applies, value, is_parent)"
        )
        for table, entries in entries_by_table.items()
    )
    value_counts = (
        unpivoted_df.where("applies")
        .groupBy("rule_no", "value")
        .agg(count("*").alias("n_records"), bool_or("is_parent").alias("has_parent"))
    )
    is_valid = col("has_parent") | (
        col("rule_no").isin(uniqueness_rule_ids) & (col("n_records") == 1)
    )
    return value_counts.where(~is_valid).drop("has_parent")
