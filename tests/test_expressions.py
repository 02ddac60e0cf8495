"""Tests for validation and evaluation of stored expressions in each dialect."""

import pytest
from pyspark.sql import SparkSession

from examloom.audits.expressions import extract_after_top_level_or
from examloom.rules.conditions import ConditionSet
from examloom.schemas import PROFILES
from examloom.settings import Dialect
from examloom.sources.small import create_local_df

INVALID = "invalid"

EXACT = {
    "1=1": True,
    "AGE>40": True,
    "`age` > '40'": True,
    'sex="F"': True,
    "sex = 'f'": False,
    "age between 45 and 50 -- inclusive": True,
    "age > 60\n\tOR tags like '%Smoker%'": True,
    "tags regexp 'Caf.'": True,
    "find_in_set('Smoker', tags) > 0": True,
    "career = 'age or (not'": False,
    "name = 'x'": None,
    "not (name = 'x')": None,
    "weight / (height * height) > 0": None,
    "weight % height = 0": None,
    "weight div height = 0": None,
    "weight / 0.0 between 1 and 2": None,
    "1 / 0 > 0 or age > 99": None,
    "age > 'old'": None,
    "sex + 1 > 0": None,
    "to_date(birthday, 'yyyy-MM-dd') is null": True,
    "make_date(2000, age, 1) is null": True,
    "split(tags, ',')[9] is null": True,
    "year(birthday) < 1980": None,
    "cast(sex as int) = 1": None,
    "weight * 100000000 > 2147483647": True,
    "weight * 9223372036854775807 is not null": True,
    "100000 * 100000 = 10000000000": True,
    "length(tags) * 1000000000 > 4000000000": True,
    "date_add(date '2000-01-01', age) > date '2000-02-01'": True,
    "lastmodifiedon - interval -1 day > lastmodifiedon": True,
    "hour(lastmodifiedon) = 0 and lastmodifiedon = '1990-01-01'": True,
    "age >= '45.5'": False,
    "age = '45.9' or age in ('45.1', 3)": False,
    "age between '4.5e1' and ' 45.5'": True,
    "length(tags) < '3000000000'": True,
    "phone > 0 and 2147483647 < phone": True,
    "phone between 1 and 20000000000": True,
    "phone < '2.5'": True,
    "concat(age, '.9') = 45": False,
    "age & 1 = 1 and 1 << 3 = 8": True,
    "tags like concat('%', alias, '%')": None,
    "tags like concat('%', alias, '%') or tags like concat('%', alias, '%')": None,
    "tags rlike concat(alias, '(')": None,
    "element_at(array(1,2,3,4,5), int(age/10)) = 4": True,
    "element_at(array(1,2,3,4,5), int(height)) = 4": None,
    "element_at(array(1), 0) = 1": INVALID,
    "": INVALID,
    " \n": INVALID,
    "age >=": INVALID,
    "age > 1 old": INVALID,
    "age > 1) or (age < 1": INVALID,
    "age > 1, age > 2": INVALID,
    "age > 1; drop table profiles": INVALID,
    "waistline > 92": INVALID,
    "id = 0": INVALID,
    "age": INVALID,
    "null": INVALID,
    "*": INVALID,
    "age > 1 && age < 99": INVALID,
    "avg(weight) > 70": INVALID,
    "count(*) > 0": INVALID,
    "rank() over (order by age) = 1": INVALID,
    "explode(array(true))": INVALID,
    "no_such_function(age)": INVALID,
    "age > 99 and tags rlike '('": INVALID,
}

IGNORE_CASE = {
    "sex = 'f'": True,
    "sex in ('f', 'x')": True,
    "sex = 'f '": False,
    "tags like '%SMOKER%'": True,
    "tags like '%CAFÉ%'": True,
    "tags like '%cafe%'": False,
    "tags like 'smoker!,%' escape '#'": False,
    "instr(tags, 'smoker') = 1": True,
    "upper(sex) = 'f'": True,
    "lower(sex) = 'F'": True,
    "'a' = 'A'": True,
    "sex < 'a'": False,
    "age >= '45'": True,
}

MYSQL = {
    "1": True,
    "0": False,
    "age": True,
    "height": False,
    "name": None,
    "find_in_set('smoker', tags)": True,
    "age > 99 || sex = 'f'": True,
    "age > 40 && !(sex = 'M')": True,
    "1 || 0 && 0": True,
    "age > 40 xor weight > 40": False,
    "1 xor 1 xor 1": True,
    " || ".join(f"age = {age % 50}" for age in range(500)): True,
    "!age = 1": False,
    "not age = 1": True,
    "career = 'a || b'": False,
    "sex = 'f  '": True,
    "sex = 0": True,
    "birthday < 1980": True,
    "age = '45 years'": True,
    "age > '44.5'": True,
    "age in ('45x', 3)": True,
    "age not in (1, null)": None,
    "age not between 46 and 50 and weight between '69kg' and 71": True,
    "(age > 40) + (weight > 60) + (sex = 'M') >= 2": True,
    "age mod 2 and age div 2 = 22": True,
    "age * -1 < 0 - 44": True,
    "10 - 3 - 2 = 5": True,
    "weight / height": None,
    "if(age, 1, 0)": True,
    "ifnull(name, '') = '' and name is null": True,
    "tags not like '%SMOKER%'": False,
    "length('男') = 3": True,
    "lastmodifiedon > '1985-01-01'": True,
    "case when age > 40 then 1 else 0 end": True,
    "case when sex = 'F ' and age = '45 y' then 1 else 0 end": True,
    "case when age then 1 else 0 end": True,
    "case sex when 'f ' then age - 45 when 'm' then 1 end": False,
    "case when height then 1 end": None,
    "if(sex = 'f', age >= 43, weight) + if(height, 'x', 2) = 3": True,
    "cast(age as signed) > 1 && cast('44.9 y' as signed) = 44": True,
    "date_format(' 1980/03/09', '%m') = '03'": True,
    "date_format('19800309', '%Y%m%d') = 19800309": True,
    "year(birthday) is null && month('1980-02-30') is null && month('1980-02') is null": True,
    "30 < age < 40": True,
    "age = 45 between 1 and 2": True,
    "!(name <=> 'x') && (name = 'x') is not true": True,
    "tags regexp '^SMOKER|x$' && locate('CAFÉ', tags) = 8": True,
    "sex like 'f '": False,
    "'_' > 'a'": True,
    "substr(tags, 0, 3) = '' && substr(tags, -4) = 'café' && substr(birthday, 1, 4) + 2 = 1980": True,
    "-45 mod -7 = -3 && -45 div 7 = -6": True,
    "null": None,
    "date_format(birthday, '%W') = 'Monday'": INVALID,
    "greatest(age, name) > 1": INVALID,
    "concat(age / 2) = '22.5000'": INVALID,
    "lastmodifiedon > 19850101": INVALID,
    "age--1": INVALID,
    "case when age end": INVALID,
    "sex = 'F": INVALID,
    "age >= ": INVALID,
    "waistline && 1": INVALID,
    "avg(age)": INVALID,
}


@pytest.mark.parametrize(
    ("dialect", "cases"),
    [
        (Dialect.EXACT, EXACT),
        (Dialect.IGNORE_CASE, IGNORE_CASE),
        (Dialect.MYSQL, MYSQL),
    ],
)
def test_evaluates_expressions_per_dialect(spark, dialect, cases):
    # Synthetic profile; the phone number is fake too.
    schema = "user_id string, age int, height int, weight int, sex string, tags string, career string, birthday string"
    profile_df = create_local_df(
        spark, [("u1", 45, 0, 70, "F", "Smoker,Café", "cook", "1978年")], schema
    )
    profile_df = profile_df.selectExpr(
        "*", "'13800138000' AS phone", r"r'a\b' AS alias"
    )
    conditions = ConditionSet(spark, [*cases, None], dialect)
    outcomes = (
        conditions.evaluate(PROFILES.with_defaults(profile_df).repartition(1))
        .first()
        .outcomes
    )
    actual = {
        expr: (
            INVALID if conditions.reasons.get(expr) else outcomes[conditions.slot(expr)]
        )
        for expr in cases
    }
    assert actual == cases
    assert outcomes[conditions.slot(None)] is None
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert SparkSession.getActiveSession().conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize(
    ("expression", "tail"),
    [
        ("a or b or c", " b or c"),
        ("a and b\nOR(c)", "(c)"),
        ("(a or b) and c", None),
        ("career = 'cook or baker'", None),
        (r"career = 'it\'s or not' or b", " b"),
        ("case when a or b then true end", None),
        ("a /* or b */ -- or c", None),
        ("floor(a) > color", None),
    ],
)
def test_extracts_text_only_after_top_level_or(expression, tail):
    assert extract_after_top_level_or(expression) == tail
