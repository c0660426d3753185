"""Tests for request parsing, validation and explanations. All request bodies, valid or not, are synthetic."""

import json
import random
from datetime import datetime

import pandas as pd
import pytest

from boomerang.decisions import requests
from boomerang.decisions.cohorts import cohort_stats
from boomerang.decisions.evidence import CohortComparison, CohortStats, ReasonStats
from boomerang.decisions.explain import ReasonRules, explain
from boomerang.decisions.labels import CALL_ACTION, DISPATCH_ACTION, with_labels
from boomerang.errors import MissingInputError
from boomerang.models.logistic import LogisticModel
from boomerang.operators.features import build_order_features
from boomerang.plans.decisions import jobs
from boomerang.plans.streams import jobs as streams
from boomerang.plans.training.jobs import build_reason_stats
from boomerang.sources import artifacts
from boomerang.sources.requests import REQUIRED_FIELDS, parse_bodies
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from tests.support import (
    CUSTOMER,
    PRODUCT,
    assert_same_rows,
    run_crosscheck,
    make_input_df,
    order,
    collect_records,
    make_request_body,
    read_sample_rows,
    write_tables,
)

VALID_BODY = make_request_body()


def make_requests_df(spark, bodies):
    rows = [
        {"request_id": i, "received_at": datetime(2026, 7, 1), "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_input_df(spark, "scoring_requests", rows)


@pytest.fixture
def lookups(spark):
    customers = [CUSTOMER, CUSTOMER | {"customer_id": "cityless", "city": None}]
    return make_input_df(spark, "customer_accounts", customers), make_input_df(
        spark, "product_catalog", [PRODUCT]
    )


def test_well_formed_requires_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY[:-1] + ",}",
        VALID_BODY.replace('"', "'"),
    ]
    malformed += [
        VALID_BODY + suffix
        for suffix in (" x", VALID_BODY, f",{VALID_BODY}", "]", ',{"seal":"0"}]')
    ]
    malformed += [
        make_request_body(discount_pct=float("nan")),
        VALID_BODY.replace("web", "w\neb"),
    ]
    well_formed = [
        VALID_BODY,
        f"\n {VALID_BODY}\t",
        "{}",
        make_request_body(seal=[1], extra={"qty": {"a": None}}, trace="x" * 100_000),
    ]
    parsed = collect_records(
        parse_bodies(make_requests_df(spark, malformed + well_formed)), "request_id"
    )
    assert [row["well_formed"] for row in parsed] == [False] * len(malformed) + [
        True
    ] * len(well_formed)
    for row in parsed[: len(malformed)]:
        assert {
            row[name]
            for name in (
                *REQUIRED_FIELDS,
                "order_id",
                "missing_fields",
                "invalid_fields",
            )
        } == {None}


def test_parsing_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(4)
    fragments = [
        *'{}[]",:\\ \n0.-e',
        "",
        "null",
        "NaN",
        '"qty":',
        '{"a":1,"a":2}',
        '[{"a":{"b":1,"b":2}}]',
    ]

    def mutate(body: str) -> str:
        start = rng.randrange(len(body) + 1)
        return body[:start] + rng.choice(fragments) + body[start + rng.randrange(4) :]

    def parse_json_object(body: str) -> dict | None:
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    bodies = [mutate(VALID_BODY) for _ in range(6000)] + [
        mutate(mutate(VALID_BODY)) for _ in range(6000)
    ]
    for row in collect_records(parse_bodies(make_requests_df(spark, bodies))):
        payload = parse_json_object(row["body"])
        missing = (
            None
            if payload is None
            else ",".join(name for name in REQUIRED_FIELDS if name not in payload)
        )
        assert (row["well_formed"], row["missing_fields"]) == (
            payload is not None,
            missing,
        ), row["body"]


def test_parsing_enforces_field_types(spark):
    cases = [
        ("qty", 2.0, 2),
        ("qty", "3", 3),
        ("qty", 2.5, None),
        ("qty", True, None),
        ("qty", [1], None),
        ("qty", 2**31, None),
        ("qty", None, None),
        ("order_value_inr", "12.50", 12.5),
        ("order_value_inr", 0.1 + 0.2, 0.1 + 0.2),
        ("order_value_inr", 1e300, 1e300),
        ("order_value_inr", 10**400, None),
        ("order_value_inr", "NaN", None),
        ("delivery_pincode", " 012345\t", " 012345\t"),
        ("delivery_pincode", 560001, None),
        ("order_id", 17, None),
        ("order_placed_at", "2026-03-08 02:30", datetime(2026, 3, 8, 2, 30)),
        ("order_placed_at", "2026-02-29 10:00", None),
        ("order_placed_at", "2026-07-01T10:00", None),
    ]
    bodies = [make_request_body(**{field: raw_value}) for field, raw_value, _ in cases]
    parsed = collect_records(
        parse_bodies(make_requests_df(spark, bodies)), "request_id"
    )
    for row, (field, raw_value, expected) in zip(parsed, cases, strict=True):
        assert (row[field], row["invalid_fields"]) == (
            expected,
            field if expected is None else "",
        ), raw_value


def test_integer_fields_are_parsed_exactly_and_flag_objects_as_invalid(spark):
    valid = {
        "20e-1": 2,
        "0.02E+2": 2,
        "2." + "0" * 60: 2,
        '" +2. "': 2,
        "-0.0": 0,
        "0e-999": 0,
        "1e1": 10,
    }
    invalid = [
        "2.00000000000000000001",
        "2." + "0" * 60 + "1",
        '"1.99999999999999999999"',
        "1e-999",
        '{"a":1,"a":2}',
    ]
    cases = valid | dict.fromkeys(invalid)
    bodies = [
        VALID_BODY.replace('"qty": 1', f'"qty": {raw_value}') for raw_value in cases
    ]
    parsed = collect_records(
        parse_bodies(make_requests_df(spark, bodies)), "request_id"
    )
    expected = [(value, "qty" if value is None else "") for value in cases.values()]
    assert [(row["qty"], row["invalid_fields"]) for row in parsed] == expected


def test_json_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    [row] = collect_records(
        parse_bodies(
            make_requests_df(
                spark, [VALID_BODY.replace('"sku"', '"SKU"')[:-1] + ', "qty": 4}']
            )
        )
    )
    assert (row["qty"], row["missing_fields"]) == (4, "sku")


def test_validation_reports_errors_from_first_failing_stage(spark, lookups):
    without_sku = {
        name: value for name, value in json.loads(VALID_BODY).items() if name != "sku"
    }
    expected_errors = {
        VALID_BODY: "",
        make_request_body(order_id=None, payment_mode="barter"): "",
        make_request_body(
            discount_pct=0, qty=1, promised_delivery_days=1, customer_prior_returns=0
        ): "",
        make_request_body(
            discount_pct=90, qty=20, promised_delivery_days=30, customer_prior_returns=2
        ): "",
        make_request_body(delivery_pincode="\t012345\n", is_gift=" Y "): "",
        "order=1": "malformed",
        make_request_body(discount_pct=90.5, qty=21, promised_delivery_days=0): (
            "range:discount_pct,range:qty,range:promised_delivery_days"
        ),
        make_request_body(
            order_value_inr=0, is_gift="y"
        ): "range:order_value_inr,range:is_gift",
        make_request_body(delivery_pincode="१२३४५६"): "range:delivery_pincode",
        make_request_body(
            customer_prior_orders=-1, customer_id="nobody"
        ): "range:customer_prior_orders",
        json.dumps(without_sku | {"customer_id": 1, "qty": 0, "is_gift": True}): (
            "missing:sku,invalid:customer_id,range:qty,invalid:is_gift"
        ),
        make_request_body(
            customer_prior_returns=5, customer_id="nobody"
        ): "returns_exceed_orders",
        make_request_body(customer_id="c1", sku="nothing"): "unknown_customer",
        make_request_body(sku="P1 "): "unknown_sku",
    }
    validated = collect_records(
        requests.validate(make_requests_df(spark, expected_errors), *lookups)
    )
    assert {row["body"]: row["errors"] for row in validated} == expected_errors
    for row in validated:
        assert (
            (row["status"] == "accepted")
            == (row["errors"] == "")
            == (row["message"] is None)
        )
        positions = [
            row["message"].index(code.partition(":")[2])
            for code in row["errors"].split(",")
            if ":" in code
        ]
        assert positions == sorted(positions)


def test_scores_extreme_valid_requests_and_rejects_incomplete_features(
    spark, sample_dir, lookups
):
    bodies = [
        make_request_body(order_value_inr=1.7e308),
        make_request_body(
            customer_prior_orders=2**31 - 1, customer_prior_returns=2**31 - 1
        ),
        make_request_body(order_placed_at="0001-01-01 00:00"),
        make_request_body(customer_id="cityless"),
    ]
    model = artifacts.load_deployed_model(Tables(spark, sample_dir))
    *extreme, incomplete = collect_records(
        requests.score_requests(make_requests_df(spark, bodies), *lookups, model),
        "request_id",
    )
    assert all(
        row["status"] == "accepted" and 0 <= row["score"] <= 1 for row in extreme
    )
    assert [incomplete[name] for name in ("status", "errors", "score")] == [
        "rejected",
        "incomplete_features",
        None,
    ]


def test_stream_scores_huge_value_with_opposite_sign_coefficients(spark, tmp_path):
    coef_overrides = {"order_value_inr_fixed": 1, "price_per_unit": -1}
    terms = [
        term | {"coef": coef_overrides.get(term["term"], term["coef"])}
        for term in read_sample_rows("model_terms")
    ]
    request = {
        "request_id": 1,
        "received_at": datetime(2026, 7, 1),
        "body": make_request_body(order_value_inr=1e307),
    }
    data_dir = write_tables(
        tmp_path,
        model_terms=terms,
        scoring_requests=[request],
        customer_accounts=[CUSTOMER],
        product_catalog=[PRODUCT],
    )
    daily_stats = streams.stream_daily_decision_monitor(spark, data_dir).first()
    assert daily_stats.accepted_count == 1 and 0 <= daily_stats.mean_score <= 1


@pytest.mark.parametrize(
    "job",
    [jobs.decide_requests, jobs.audit_explanations, streams.decide_request_stream],
)
def test_reasons_use_stored_stats_without_reading_order_history(
    spark, sample_dir, tmp_path, job
):
    with pytest.raises(MissingInputError, match="reason_stats"):
        job(spark, sample_dir, tmp_path / "output")
    assert not (tmp_path / "output").exists()
    build_reason_stats(spark, sample_dir, tmp_path / "stats")
    assert (
        job(
            spark,
            write_tables(tmp_path / "data", labelled_orders=None),
            stats_dir=tmp_path / "stats",
        ).count()
        > 0
    )


def test_audit_writes_explanations_for_extreme_and_sampled_orders(
    spark, sample_dir, tmp_path
):
    jobs.audit_explanations_from_history(spark, sample_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    expected = run_crosscheck("listed_reason_groups", sample_dir).to_pylist()
    extreme, sampled = (
        collect_records(workspace.read(f"{kind}_explanations"), "order_id")
        for kind in ("extreme", "sampled")
    )
    scores = sorted(run_crosscheck("score_orders", sample_dir)["score"].to_pylist())
    assert sorted(row["score"] for row in extreme) == scores[:3] + scores[-5:]
    assert len({row["order_id"] for row in sampled}) == 3
    groups = {
        row["order_id"]: (row["groups_up"], row["groups_down"]) for row in expected
    }
    assert all(
        (row["groups_up"], row["groups_down"]) == groups[row["order_id"]]
        for row in extreme + sampled
    )
    jobs.audit_explanations(spark, sample_dir, tmp_path)
    assert (
        collect_records(workspace.read("sampled_explanations"), "order_id") == sampled
    )


def test_labels_use_unrounded_score(spark):
    labels = {
        0.0799999: (0.08, "8%", "Low", DISPATCH_ACTION),
        0.08: (0.08, "8%", "Medium", DISPATCH_ACTION),
        0.1199999: (0.12, "12%", "Medium", DISPATCH_ACTION),
        0.12: (0.12, "12%", "High", CALL_ACTION),
        0.125: (0.125, "12%", "High", CALL_ACTION),
        0.25: (0.25, "25%", "Very high", CALL_ACTION),
        0.599: (0.599, "60%", "Very high", CALL_ACTION),
        0.6: (0.6, "60% or more", "Very high", CALL_ACTION),
    }
    labelled_df = with_labels(
        spark.createDataFrame(pd.DataFrame({"score": list(labels)}))
    )
    assert [tuple(row) for row in labelled_df.collect()] == list(labels.values())


@pytest.mark.parametrize(
    "group, cohort, size, rates, direction, verdict",
    [
        ("gift", "gift", 200, (0.15, 0.12), +1, "qualified"),
        ("gift", "gift", 200, (0.12, 0.15), -1, "qualified"),
        ("gift", "gift", 200, (0.15, 0.12), -1, "contradictions"),
        ("gift", "gift", 199, (0.15, 0.12), -1, "small_cohort"),
        ("gift", "gift", 199, (0.14999, 0.12), +1, "small_gap"),
        ("gift", "gift", 0, (None, 0.12), +1, "small_gap"),
        ("history", "3+", 12, (0.7, 0.09), +1, "qualified"),
        ("family", "3+", 12, (0.7, 0.09), +1, "small_cohort"),
    ],
)
def test_reason_eligibility_rules(group, cohort, size, rates, direction, verdict):
    comparison = CohortComparison(
        group,
        CohortStats(cohort, "", size, rates[0]),
        CohortStats("rest", "", 5000, rates[1]),
    )
    assert ReasonRules().verdict(comparison, direction) == verdict


def test_reason_ties_are_broken_by_group_order(spark, lookups):
    risky = order(
        order_id="risky",
        payment_mode="cod",
        sales_channel="web",
        is_gift="Y",
        returned=1,
    )
    safe = order(
        order_id="safe",
        payment_mode="emi",
        sales_channel="app",
        is_gift="N",
        returned=0,
    )
    features = build_order_features(
        make_input_df(spark, "labelled_orders", [risky, safe]), *lookups
    )
    weights = {
        name: {risky[name]: 0.1, safe[name]: -0.1}
        for name in ("is_gift", "sales_channel", "payment_mode")
    }
    model = LogisticModel(0.0, {}, {}, weights)
    stats = ReasonStats(cohort_stats(features))
    explained = collect_records(
        explain(features, model, stats, ReasonRules(min_cohort_size=1)), "order_id"
    )
    groups = [(row["groups_up"], row["groups_down"]) for row in explained]
    assert groups == [("payment,channel,gift", ""), ("", "payment,channel")]


def test_reasons_match_evidence_sentences_with_rates_and_counts(spark, rough_dir):
    sentences = {}
    for row in collect_records(jobs.reason_evidence(spark, rough_dir)):
        sentences[row["order_id"], row["reason_group"]] = row["sentence"]
        for side in ("cohort", "compared"):
            assert f" {100 * row[f'{side}_rate']:.1f}% " in row["sentence"]
            assert f" {row[f'{side}_count']} " in row["sentence"]
    for row in collect_records(jobs.explain_orders(spark, rough_dir)):
        for side in ("up", "down"):
            groups = filter(None, row[f"groups_{side}"].split(","))
            assert row[f"reasons_{side}"] == [
                sentences[row["order_id"], group] for group in groups
            ]


def test_request_decisions_match_batch_results(spark, sample_dir, tmp_path):
    decisions_df = jobs.decide_requests_from_history(spark, sample_dir, tmp_path)
    accepted_df = decisions_df.where("status = 'accepted'")
    assert_same_rows(
        accepted_df.select("request_id", "score"),
        run_crosscheck("request_scores", sample_dir).drop_columns("p"),
    )

    accepted_ids = {row["request_id"] for row in collect_records(accepted_df)}
    orders = [
        row | {"order_id": str(row["request_id"]), "is_gift": row["is_gift"].strip()}
        for row in run_crosscheck("parse_requests", sample_dir).to_pylist()
        if row["request_id"] in accepted_ids
    ]
    batch_reasons = run_crosscheck(
        "listed_reason_groups",
        write_tables(tmp_path / "data", unlabelled_orders=orders),
    )
    assert_same_rows(
        accepted_df.selectExpr(
            "string(request_id) AS order_id", "groups_up", "groups_down"
        ),
        batch_reasons.select(["order_id", "groups_up", "groups_down"]),
    )

    raw_requests = read_sample_rows("scoring_requests")
    rejected = {
        row["request_id"]: row["body"]
        for row in raw_requests
        if row["request_id"] not in accepted_ids
    }
    quarantine = collect_records(Workspace(spark, tmp_path).read("request_quarantine"))
    assert {
        row["request_id"]: row["body"] for row in quarantine if row["message"]
    } == rejected
    for row in collect_records(decisions_df.where("status = 'rejected'")):
        assert set(list(row.values())[decisions_df.columns.index("score") :]) == {None}
