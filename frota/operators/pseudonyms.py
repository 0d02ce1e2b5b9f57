"""Keyed pseudonyms for personal data.

A pseudonym is the HMAC-SHA256 of a value's plain form under a secret key:
equal values stay equal, so people and vehicles can be counted and joined,
but without the key nobody can find a value by trying all possible ones.
"""

from __future__ import annotations

import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SETTING = "FROTA_PSEUDONYM_KEY"
_session_key = secrets.token_hex(32)


def secret_key() -> str:
    """The key in the environment variable FROTA_PSEUDONYM_KEY; without it one that lasts as long as this process."""
    return os.environ.get(KEY_SETTING) or _session_key


def pseudonym(value: Column, key: str) -> Column:
    """64 hexadecimal digits; null for a null or empty value.

    Worked out in Python, since an expression would hold the key, and plans are
    written to logs.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = key.encode()

    @F.pandas_udf("string")
    def keyed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(secret, v.encode(), "sha256").hex() if v else None)

    return keyed(value)


def digits(value: str) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def plain_plate(value: str) -> Column:
    return F.regexp_replace(F.upper(value), r"[-\s\p{Z}]", "")


def plain_mail(value: str) -> Column:
    return F.lower(F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def pseudonymize_holders(holders: DataFrame, key: str) -> DataFrame:
    """Policyholders with pseudonyms for tax id, plate, mail and phone; names and notes are left out."""
    return holders.select(
        "holder_id", pseudonym(digits("cpf"), key).alias("cpf_pseudonimo"), pseudonym(plain_plate("placa"), key).alias("placa_pseudonimo"),
        pseudonym(plain_mail("email"), key).alias("email_pseudonimo"), pseudonym(digits("telefone"), key).alias("telefone_pseudonimo"),
        "marca", "modelo", "created_at")
