"""A scenario with five synthetic users and three guidelines, small enough to compute expected results by hand."""

from examloom.states import PUBLISHED
from tests.support.datasets import january_timestamp


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_scenario(**overrides):
    profiles = make_rows(
        "user_id age sex tags lastmodifiedon",
        ("u1", 50, "F", "smoker", january_timestamp(10)),
        ("u2", 30, "M", "", january_timestamp(10)),
        ("u3", 60, "M", "smoker", january_timestamp(10)),
        ("u4", None, "F", "smoker", january_timestamp(10)),
        ("u5", 10, "M", "", january_timestamp(10)),
    )
    profiles[2]["lastevaluatedon"] = january_timestamp(10)
    return {
        "profiles": profiles,
        "guidelines": make_rows(
            "examguideline_id disease_id status highriskexpression lowriskexpression",
            ("g1", "d1", PUBLISHED, "tags like '%smoker%'", "age >= 18"),
            ("g2", "d9", PUBLISHED, "age > 55 or sex = 'F'", None),
            ("g3", "d1", "draft", "1=1", "1=1"),
        ),
        "exam_solutions": make_rows(
            "examsolution_id examguideline_id risktype startage endage subgroup examfrequency_id examitem_id",
            ("s1", "g1", "high", 50, 74, "A", "f1", "i1"),
            ("s2", "g1", "low", 40, 80, None, "f9", "i2"),
            ("s3", "g1", "low", 18, 30, "A", "f1", "i9"),
            ("s4", "g3", "high", 0, 120, "B", "f1", "i1"),
        ),
        "diseases": make_rows("disease_id name", ("d1", "cough")),
        "exam_items": make_rows(
            "examitem_id name", ("i1", "scan"), ("i2", "blood count")
        ),
        "exam_frequencies": make_rows("examfrequency_id name", ("f1", "every 1 year")),
        **overrides,
    }


def make_edit(edit_id, user_id, lastmodifiedon, **fields):
    timestamps = {"receivedon": january_timestamp(30), "lastmodifiedon": lastmodifiedon}
    return {"edit_id": edit_id, "user_id": user_id, **timestamps, **fields}


def make_rule(rule_id, user_id, ruleexpression="1=1", **fields):
    defaults = {
        "guideline_id": "g1",
        "risktype": "high",
        "status": "pending",
        "sysflag": "toMatch",
    }
    return {
        "rule_id": rule_id,
        "user_id": user_id,
        "ruleexpression": ruleexpression,
        **defaults,
        **fields,
    }
