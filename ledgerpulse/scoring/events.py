"""Score events, using fallback values on failure so that no rows are dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, struct
from ledgerpulse.profile import baseline, master, money
from ledgerpulse.vocabulary import DEFAULT_SEGMENT

SCORING_PROFILE_FEATURES = (
    money.BALANCE,
    baseline.ADOPTION,
    master.CRM,
    master.CUSTOMER_ATTRIBUTES,
)

# The twelve model inputs. Never include the training label ``pattern_phase`` (target leakage).
REQUEST_FIELDS = {
    "kind": "kind",
    "customer_id": "customer_id",
    "transaction_id": "coalesce(event_id, concat(customer_id, '-', ts_ms))",
    "amount": "double(amount)",
    "description": "description",
    "category_code": "merchant_category",
    "detected_patterns": "patterns",
    "current_balance": "double(balance)",
    "estimated_monthly_income": "estimated_monthly_income",
    "has_investments": "has_investments",
    "has_mortgage": "has_mortgage",
    "segment": f"coalesce(segment, '{DEFAULT_SEGMENT}')",
}

RESPONSE_SCHEMA = "struct<intent_class:string,risk_score:double,opportunity_score:double,timed_out:boolean>"

Scorer = Callable[[DataFrame], DataFrame]
"""Takes a DataFrame with a ``request`` struct and returns every row with an ``answer`` struct
matching ``RESPONSE_SCHEMA``. A null or incomplete response counts as a failure."""


def with_requests(events: DataFrame) -> DataFrame:
    """Add the ``request`` struct to profiled events. Requires the ``patterns`` column."""
    return extend(events, request=struct(REQUEST_FIELDS))


def score_events(events: DataFrame, scorer: Scorer | None) -> DataFrame:
    """Add ``intent_class``, ``risk_score``, ``opportunity_score`` and ``scored``.

    The intent is UNKNOWN on failure and TIMEOUT on timeout, both with zero scores and ``scored``
    false. If ``scorer`` is None, the intent is null, the scores are 0 and ``scored`` is true.
    """
    score_columns = ("risk_score", "opportunity_score")
    if scorer is None:
        default_scores = dict.fromkeys(score_columns, "0D")
        return extend(
            events, scored="true", intent_class="string(NULL)", **default_scores
        )
    finite_condition = " AND ".join(
        f"abs(answer.{column}) < double('inf')" for column in score_columns
    )
    return extend(
        scorer(with_requests(events)),
        scored=f"""answer.timed_out IS NOT TRUE AND answer.intent_class IS NOT NULL
                   AND ({finite_condition}) IS TRUE""",
        intent_class="""CASE WHEN scored THEN answer.intent_class
                             WHEN answer.timed_out THEN 'TIMEOUT' ELSE 'UNKNOWN' END""",
        **{column: f"IF(scored, answer.{column}, 0D)" for column in score_columns},
    ).drop("request", "answer")
