from candlewick.operators import normalize as nrm
from candlewick.schemas import FEED_SCHEMA

BASE = '{"e":"trade","E":1704067201005,"s":"A","t":1,"p":"100.50","q":"0.25","T":1704067201000}'


def verdicts(spark, texts):
    rows = [(i, 1, None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    return {r["recv_id"]: r for r in nrm.read_messages(df).collect()}


def test_accepts_quoted_or_bare_numbers(spark):
    v = verdicts(spark, [BASE, BASE.replace('"p":"100.50"', '"p":100.5'), BASE.replace('"t":1', '"t":"1"'),
                         BASE.replace('"p":"100.50"', '"p":" 1.5e2 "'), BASE.replace('"p":"100.50"', '"p":"nan"'),
                         " " + BASE.replace("{", "{ ", 1) + " "])
    for i in range(6):
        assert v[i]["reason"] is None, v[i]
    assert (v[0]["trade_id"], v[0]["symbol"], v[0]["price"], v[0]["quantity"], v[0]["event_time_ms"],
            v[0]["trade_time_ms"]) == (1, "A", 100.5, 0.25, 1704067201005, 1704067201000)
    assert v[3]["price"] == 150.0


def test_rejection_reasons_in_order(spark):
    texts = [
        BASE.replace(',"q":"0.25"', ""),                    # q missing
        BASE.replace('"p":"100.50"', '"p":"abc"'),
        BASE.replace('"p":"100.50"', '"p":""'),
        BASE.replace('"p":"100.50"', '"p":"1,5"'),
        "not json",
        BASE.replace('"t":1', '"t":1.5'),
        BASE.replace('"s":"A"', '"s":null'),
        BASE.replace('"s":"A"', '"S":"A"'),
        '{"stream":"a@trade","data":' + BASE + "}",
        '{"result":null,"id":5}',
        "ping",
        BASE[:40],
        BASE.replace('"s":"A"', '"s":"A\tB"'),              # raw tab inside a string
        BASE + " x",
        BASE.replace('"s":"A"', '"s":5'),
        BASE.replace('"t":1', '"t":99999999999999999999'),
    ]
    v = verdicts(spark, texts)
    got = [(v[i]["reason"], v[i]["missing"]) for i in range(len(texts))]
    assert got == [
        ("missing_key", "q"), ("bad_number", None), ("bad_number", None), ("bad_number", None),
        ("not_object", None), ("bad_number", None), ("bad_symbol", None), ("missing_key", "s"),
        ("missing_key", "t,s,p,q,E,T"), ("missing_key", "t,s,p,q,E,T"), ("not_object", None),
        ("not_object", None), ("not_object", None), ("not_object", None), ("bad_symbol", None),
        ("bad_number", None)]


def test_accepted_and_rejected_partition_the_feed(spark, data_dir):
    from candlewick.sources.tables import read_feed
    feed = read_feed(spark, f"{data_dir}/sf0.01/feed_messages.parquet")
    ok = nrm.normalize_feed(feed).select("recv_id")
    bad = nrm.feed_rejects(feed).select("recv_id")
    assert ok.count() + bad.count() == feed.count()
    assert ok.union(bad).distinct().count() == feed.count()


def test_wire_records_parse_back_to_the_trade(spark, data_dir):
    from candlewick.operators.decode import decode_wire_records
    from candlewick.sources.tables import read_feed
    feed = read_feed(spark, f"{data_dir}/sf0.001/feed_messages.parquet")
    trades = nrm.normalize_feed(feed)
    back = decode_wire_records(nrm.wire_records(feed), keep=("recv_id",))
    assert trades.exceptAll(back).count() == 0 and back.exceptAll(trades).count() == 0


def test_text_beyond_one_json_value_is_no_object(spark):
    # Made-up malformed messages.
    v = verdicts(spark, [BASE + "]", BASE + "}] hello", BASE + BASE, BASE + "," + BASE, BASE + "] hello"])
    assert {r["reason"] for r in v.values()} == {"not_object"}


def test_an_integer_text_with_a_line_break_is_refused(spark):
    v = verdicts(spark, [BASE.replace('"t":1', '"t":"5\\n"'), BASE.replace('"t":1', '"t":"5"')])
    assert v[0]["reason"] is not None and v[1]["reason"] is None
