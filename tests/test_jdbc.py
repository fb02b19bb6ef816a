"""Connection settings and parallel split predicates for the database copy.

No database is started here; these check the parts that need none.
"""

import pytest

from lifecycle_analytics.sources import jdbc


def test_connection_reads_every_setting_from_the_environment():
    # Made-up connection settings for the test.
    env = {"DB_HOST": "db.example", "DB_PORT": "5432", "DB_NAME": "crm",
           "DB_USER": "reader", "DB_PASSWORD": "not-a-real-password"}
    conn = jdbc.connection_from_env(env)
    assert conn["url"] == "jdbc:postgresql://db.example:5432/crm"
    assert conn["properties"]["user"] == "reader"
    assert "not-a-real-password" not in conn["url"]


def test_missing_settings_are_named():
    with pytest.raises(KeyError, match="DB_PASSWORD"):
        jdbc.connection_from_env({"DB_HOST": "h", "DB_PORT": "1", "DB_NAME": "n",
                                  "DB_USER": "u"})


def test_hash_predicates_cover_every_partition_once():
    preds = jdbc.hash_predicates("invoice_id", 4)
    assert len(preds) == 4 and len(set(preds)) == 4
    assert all("invoice_id" in p for p in preds)


def test_query_parameters_are_bound_as_literals(monkeypatch):
    seen = {}

    class Reader:
        def format(self, f):
            return self

        def option(self, k, v):
            seen[k] = v
            return self

        def options(self, **kw):
            return self

        def load(self):
            return seen

    class Session:
        read = Reader()

    conn = {"url": "jdbc:postgresql://h:1/d", "properties": {"user": "u"}}
    out = jdbc.read_query(Session(), conn, "SELECT * FROM company WHERE name = :n AND id > :i AND id < :id",
                          {"n": "O'Brien", "i": 5, "id": 9})
    assert out["query"] == ("SELECT * FROM company WHERE name = 'O''Brien' AND id > 5 "
                            "AND id < 9")


def test_a_value_is_never_read_as_a_parameter():
    from lifecycle_analytics.sources.jdbc import bind

    query = "SELECT d::date FROM t WHERE name = :n AND code = :p AND x = :other"
    assert bind(query, {"n": ":p", "p": " OR 1=1 --"}) == (
        "SELECT d::date FROM t WHERE name = ':p' AND code = ' OR 1=1 --' AND x = :other")


def test_hash_slices_hold_every_row():
    from lifecycle_analytics.sources.jdbc import hash_predicates

    slices = hash_predicates("k", 3)
    assert slices[0].endswith("OR k IS NULL") and not any("abs" in s or "NULL" in s for s in slices[1:])
