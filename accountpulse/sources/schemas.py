"""Declared schemas of the raw extracts.

Reading with a declared schema (instead of trusting each file's footer) keeps
column types stable across extracts and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(18, 6)
S, L, TS, D, B = StringType(), LongType(), TimestampType(), DateType(), BooleanType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "company": _schema(("id", L), ("name", S)),
    "contracts": _schema(("id", S), ("company_id", L), ("contract_type", S), ("contract_start", TS),
                         ("contract_end", TS)),
    "plans": _schema(("id", S), ("type", S), ("active", B), ("eligible_category", S), ("price", MONEY),
                     ("credits", L)),
    "saas_fee_payments": _schema(("base_payment_date", D), ("company_id", L), ("company_name", S),
                                 ("contract_id", S), ("monthly_fixed_fee", MONEY)),
    "saas_monthly_fees": _schema(("uuid", S), ("base_month", D), ("contract_id", S),
                                 ("monthly_fixed_fee", MONEY)),
    "profiles": _schema(("_id", S), ("email", S), ("created_at", TS)),
    "sessions": _schema(("event_id", S), ("day", TS), ("status", S), ("session_type", S), ("b2_type", S),
                        ("profileId", S), ("company_id", S), ("contract_id", S),
                        ("subscription_subscriptionId", S), ("subscription_planId", S),
                        ("subscription_validationCode", S), ("price", MONEY), ("charge_value", MONEY),
                        ("b2b_paid_value", MONEY), ("professionalCompensation", MONEY), ("_synced_at", TS)),
    "session_taxonomy": _schema(("event_id", S), ("profileId", S)),
    "app_actions": _schema(("action_id", S), ("source", S), ("base_date", TS), ("user_id", S),
                           ("contract_id", S), ("plan_id", S), ("subscription_id", S), ("validation_code", S),
                           ("content_id", S), ("subscope", S), ("items", S), ("interaction", S),
                           ("professional_id", S), ("journey_start", B), ("screen_path", S), ("_synced_at", TS)),
    "daily_subscriptions": _schema(("id", S), ("base_date", D), ("status", S), ("profile_id", S),
                                   ("contract_id", S), ("plan_id", S), ("validation_code", S)),
    "portal_actions": _schema(("action_id", S), ("base_date", TS), ("organization_id", L), ("user_id", S),
                              ("user_pseudo_id", S), ("email", S), ("scope", S), ("role", S)),
    "business_charges": _schema(("id", L), ("company_id", L), ("contract_id", S), ("charge_date", TS),
                                ("charge_type", S), ("value", MONEY)),
    "gmv_b2b_fixed": _schema(("uuid", S), ("base_month", D), ("contract_id", S), ("plan_id", S), ("component", S),
                             ("amount", MONEY)),
    "platform_events": _schema(("event_id", S), ("event_type", S), ("day", TS), ("status", S), ("session_type", S),
                               ("company_id", S), ("contract_id", S), ("price", MONEY), ("charge_value", MONEY),
                               ("b2b_paid_value", MONEY), ("profile_id", S), ("plan_id", S), ("subscription_id", S),
                               ("validation_code", S), ("score", L)),
    "subscription_credit_transaction": _schema(("id", S), ("created_at", TS), ("transaction_type", S), ("value", L),
                                               ("subscription_id", S), ("plan_id", S), ("profile_id", S)),
    "daily_validation_code": _schema(("code", S), ("base_date", D), ("active", B), ("contract_id", S), ("plan_id", S)),
}

# Columns that identify a row (or its business key) in each table.
FIRST_COLUMN = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Sources of app actions (the ``source`` column); each is one path of the activity ledger.
APP_SOURCES = ("content", "home", "session", "access", "journey", "chat", "payment", "welcome",
               "mood_tracker", "ibc")
