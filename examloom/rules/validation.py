"""Validate rule expressions as predicates on the profile schema and translate them to Spark SQL by dialect.

Expressions are trusted code: validation prevents a malformed rule from failing a job, but is not a sandbox.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from examloom.rules import syntax
from examloom.rules.binding import rule_session
from examloom.rules.mysql import Unsupported, respell_condition
from examloom.schemas import PROFILES
from examloom.settings import Dialect

CASE_INSENSITIVE_COLLATION = "UTF8_LCASE"

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_TRAILING_ARITHMETIC_PATTERN = re.compile(r"[\s)]*[-+*]")
# (prefix, suffix) patterns around a literal that is a complete comparison operand or a BETWEEN bound.
_RIGHT_OPERAND_PATTERNS = (
    r"((?<![<>-])[<>]|<>|=|\bbetween|\band)[\s(]*\Z",
    r"\s*(\Z|[),]|(and|or|then|else|end|when)\b)",
)
_LEFT_OPERAND_PATTERNS = (
    r"(\A|[(,]|\b(and|or|not|when|then|else))\s*\Z",
    r"\s*([<>](?![<>])|<>|!?=|(not\s+)?between\b)",
)
# A quoted number that an integer cast would truncate or reject.
_QUOTED_WIDE_NUMBER_PATTERN = re.compile(
    r"""(['"]) *(?![+-]?\d{1,9} *\1)([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\1"""
)


class ValidationResult(NamedTuple):
    """The Spark SQL for a valid expression, or the reason it failed validation."""

    sql: str | None = None
    reason: str | None = None


_validation_cache: WeakKeyDictionary[
    SparkContext, dict[tuple[str, Dialect], ValidationResult]
] = WeakKeyDictionary()


def validate_expressions(
    spark: SparkSession, expressions: Collection[str], dialect: Dialect
) -> dict[str, ValidationResult]:
    """Validate expressions against the declared profile schema, caching results per Spark application."""
    cache = _validation_cache.setdefault(spark.sparkContext, {})
    if uncached := [
        expression for expression in expressions if (expression, dialect) not in cache
    ]:
        with _suppress_error_logs():
            profiles_df = _empty_profiles(rule_session(spark))
            results = {
                expression: _analyse_expression(profiles_df, expression, dialect)
                for expression in uncached
            }
            results |= _find_compile_errors(
                profiles_df,
                {expr: result.sql for expr, result in results.items() if result.sql},
            )
        cache.update(
            {(expression, dialect): result for expression, result in results.items()}
        )
    return {expression: cache[expression, dialect] for expression in expressions}


def _empty_profiles(spark: SparkSession) -> DataFrame:
    """Return an empty profiles DataFrame that the optimizer can't prune, so expressions on it are still compiled."""
    columns = (
        f"CAST(id AS {sql_type}) AS `{name}`"
        for name, sql_type in PROFILES.types.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .filter("id < 0")
        .selectExpr(*columns)
        .alias("no_profiles")
    )


def _analyse_expression(
    profiles_df: DataFrame, expression: str, dialect: Dialect
) -> ValidationResult:
    if not syntax.tokens(expression):
        return ValidationResult(reason="the expression is blank")
    if not syntax.is_balanced(expression):
        return ValidationResult(reason="the parentheses don't pair up")
    try:
        if dialect is Dialect.MYSQL:
            expression = respell_condition(expression)
        base_sql = f"({expression}\n)"
        profiles_df.filter(base_sql)
    except (Unsupported, *_SPARK_ERRORS) as error:
        return ValidationResult(reason=_summarize_error(error))
    candidates = _candidate_rewrites(
        _unquote_numbers(profiles_df, base_sql),
        ignore_case=dialect is Dialect.IGNORE_CASE,
    )
    return ValidationResult(
        next((sql for sql in candidates if _can_resolve(profiles_df, sql)), base_sql)
    )


def _can_resolve(profiles_df: DataFrame, sql: str) -> bool:
    try:
        profiles_df.filter(sql)
    except _SPARK_ERRORS:
        return False
    return True


def _unquote_numbers(profiles_df: DataFrame, expression: str) -> str:
    """Unquote decimal and long integer literals in numeric contexts, as in `age >= '44.5'`.

    Spark implicitly casts between dates and strings but not between dates and numbers, so a context is numeric if it
    resolves with a numeric literal but not with a date literal.
    """

    def unquote_token(token: syntax.Token) -> str:
        def resolves_with(literal: str) -> bool:
            return _can_resolve(
                profiles_df,
                f"{expression[: token.start()]} {literal} {expression[token.end() :]}",
            )

        match = _QUOTED_WIDE_NUMBER_PATTERN.fullmatch(token[0])
        return (
            f" {match[2]} "
            if match
            and resolves_with(match[2])
            and not resolves_with("DATE '2000-01-01'")
            else token[0]
        )

    return syntax.respell(expression, unquote_token)


def _candidate_rewrites(expression: str, ignore_case: bool) -> Iterator[str]:
    """Yield rewrites that widen integers to 64 bits and optionally apply a case-insensitive collation to strings.

    Numeric literals in comparisons become doubles, because Spark would otherwise narrow a string operand to the
    literal's type. The second rewrite leaves literals unchanged, for clauses such as ESCAPE that require plain ones.
    """

    def rewrite_column(token: syntax.Token) -> str:
        sql_type = PROFILES.types.get(syntax.profile_column(token))
        if sql_type == "string" and ignore_case:
            return f"({token[0]} COLLATE {CASE_INSENSITIVE_COLLATION})"
        return f"bigint({token[0]})" if sql_type == "int" else token[0]

    def rewrite_column_or_literal(token: syntax.Token) -> str:
        if token.lastgroup == "text" and ignore_case:
            return f"{token[0]} COLLATE {CASE_INSENSITIVE_COLLATION} "
        if token[0].isdigit() and _is_arithmetic_operand(token):
            return f"{token[0]}L"
        fits_in_double = token.lastgroup == "number" and float(token[0]) < 2**53
        return (
            f"{token[0]}D"
            if fits_in_double and _is_comparison_operand(token)
            else rewrite_column(token)
        )

    yield syntax.respell(expression, rewrite_column_or_literal)
    yield syntax.respell(expression, rewrite_column)


def _is_comparison_operand(token: syntax.Token) -> bool:
    before = token.string[: token.start()].rstrip()[-40:].lower()
    after = token.string[token.end() :].lower()
    return any(
        re.search(prefix, before) and re.match(suffix, after)
        for prefix, suffix in (_LEFT_OPERAND_PATTERNS, _RIGHT_OPERAND_PATTERNS)
    )


def _is_arithmetic_operand(token: syntax.Token) -> bool:
    before = token.string[: token.start()].rstrip("( \t\r\n")
    return before.endswith(("-", "+", "*")) or bool(
        _TRAILING_ARITHMETIC_PATTERN.match(token.string, token.end())
    )


def _find_compile_errors(
    profiles_df: DataFrame, sql_by_expression: dict[str, str]
) -> dict[str, ValidationResult]:
    """Bisect to find expressions that pass analysis but fail to compile, e.g. because of a malformed pattern."""
    try:
        profiles_df.selectExpr(
            f"array({', '.join(sql_by_expression.values())})"
        ).first()
        return {}
    except _SPARK_ERRORS as error:
        reason = _summarize_error(error)
    # Health check: if this also fails, the error comes from the cluster rather than an expression.
    profiles_df.count()
    if len(sql_by_expression) <= 1:
        return dict.fromkeys(sql_by_expression, ValidationResult(reason=reason))
    pairs = list(sql_by_expression.items())
    return _find_compile_errors(profiles_df, dict(pairs[::2])) | _find_compile_errors(
        profiles_df, dict(pairs[1::2])
    )


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


@contextmanager
def _suppress_error_logs() -> Iterator[None]:
    """Suppress PySpark's stack trace logging for analysis errors, which are expected here and returned as results."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled
