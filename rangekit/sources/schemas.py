"""Declared schemas of the refund tables.

Every table is read with its schema; nothing is inferred.  Ids, serials and
money are ``bigint``; times are timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

L, S, T, B, D = LongType(), StringType(), TimestampNTZType(), BooleanType(), DateType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


SCHEMAS: dict[str, StructType] = {
    "cards": _schema(("card_id", L), ("serial", L), ("status", L), ("batch_id", L),
                     ("balance", L), ("pin", S), ("version", L), ("user_id", L)),
    "card_history": _schema(("card_id", L), ("version", L), ("status", L),
                            ("start_ts", T), ("end_ts", T), ("user_id", L)),
    "batches": _schema(("batch_id", L), ("price", L), ("name", S), ("issued_ts", T)),
    "fraud_cards": _schema(("serial", L), ("batch_id", L), ("price", L),
                           ("status_name", S), ("added_ts", T)),
    "warehouse_ranges": _schema(("lo", L), ("hi", L), ("loaded_ts", T)),
    "requests": _schema(("request_id", L), ("customer_id", L), ("bank_id", L),
                        ("bank_account", S), ("person_account", S), ("status", L),
                        ("payment_type", L)),
    "request_ranges": _schema(("request_id", L), ("lo", L), ("hi", L), ("face_value", L)),
    "request_history": _schema(("history_id", L), ("request_id", L), ("user_id", L),
                               ("ts", T), ("bank_id", L), ("bank_account", S),
                               ("person_account", S), ("status", L), ("payment_type", L)),
    "activations": _schema(("activation_id", L), ("request_id", L), ("phone", L),
                           ("user_id", L), ("start_ts", T), ("closed", B)),
    "activation_cards": _schema(("card_id", L), ("activation_id", L), ("serial", L),
                                ("result_code", S), ("result_message", S),
                                ("leased_ts", T), ("lease_id", L)),
    "activation_results": _schema(("seq", L), ("card_id", L), ("result_code", S),
                                  ("result_message", S), ("ts", T)),
    "range_submissions": _schema(("submission_id", L), ("seq", L), ("ts", T), ("actor", S),
                                 ("session_id", S), ("range_list", S), ("customer_id", L),
                                 ("surname", S), ("first_name", S), ("patronymic", S),
                                 ("passport", S), ("address", S), ("birth_date", D),
                                 ("phone", S), ("payment_type", L), ("bank_id", L),
                                 ("bank_account", S), ("person_account", S)),
}

# The twelve raw tables of the refund system, in load order.
REFUND_TABLES = tuple(SCHEMAS)
