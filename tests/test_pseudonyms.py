"""Pseudonyms keep equal values equal and depend on the key."""

import datetime as dt
import hashlib
import hmac

import pytest

from frota.operators.pseudonyms import pseudonymize_holders

T = dt.datetime(2025, 1, 2)
# Made-up people for the test.
HOLDERS = [
    (1, "Ana", "123.456.789-09", "ABC-1234", " Ana@Mail.com ", "(11) 91234-5678", "Fiat", "Uno", "note", T),
    (2, "Bia", "12345678909", "abc 1234", "ana@mail.com", "11912345678", "Fiat", "Uno", None, T),
    (3, "Caio", None, "ABC1D23", "", "-", None, None, None, T),
    (3, "Caio", "123", " -", None, None, None, None, None, T),
]
SCHEMA = ("holder_id long, nome string, cpf string, placa string, email string, telefone string, marca string, modelo string, "
          "observacao string, created_at timestamp")


def test_equal_values_share_a_pseudonym(spark):
    holders = spark.createDataFrame(HOLDERS, SCHEMA)
    result = pseudonymize_holders(holders, "a made-up key")
    one, two, three, four = result.collect()
    assert result.columns == ["holder_id", "cpf_pseudonimo", "placa_pseudonimo", "email_pseudonimo", "telefone_pseudonimo", "marca", "modelo", "created_at"]
    assert tuple(one)[1:] == tuple(two)[1:] and None not in tuple(one)
    assert one.placa_pseudonimo == hmac.new(b"a made-up key", b"ABC1234", hashlib.sha256).hexdigest()
    assert tuple(three)[1:5] == (None, three.placa_pseudonimo, None, None) and three.placa_pseudonimo not in (None, one.placa_pseudonimo)
    assert four.placa_pseudonimo is None and four.cpf_pseudonimo != one.cpf_pseudonimo
    other = pseudonymize_holders(holders, "another").first()
    assert not set(tuple(other)[1:5]) & set(tuple(one)[1:5])


def test_key_stays_out_of_plans(spark):
    result = pseudonymize_holders(spark.createDataFrame(HOLDERS, SCHEMA), "hush-hush")
    assert "hush-hush" not in result._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymize_holders(spark.createDataFrame(HOLDERS, SCHEMA), "")
