"""The tokenizers against a plain Python statement of the same rules, on
generated text full of the characters the rules treat specially."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.functions.words import STOP_WORDS, normalized_words, raw_tokens, token_run_count, tokenize_case_kept

WS = "[ \t\n\r\f\x0b]"
ALPHABET = list("abcnstIT'\"?$.!,|;:@#%&()[]{}<>-") + [" ", "\t", "\n", "\r", "\f", "\x0b", "é", "ß", "Ω", "😀"]
WORDS = ["didn't", "it's", "we'll", "I'm", "you're", "they've", "he'd", "The", "view,", "\"quoted\""]
texts = st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=40),
                           st.lists(st.sampled_from(WORDS + [" ", "\n"]), max_size=8).map("".join)),
                 min_size=20, max_size=60)


def tokenize_rule(text):
    text = re.sub(r"[?$.!,|;]", "", text)
    text = re.sub(r'([:@#%&()\[\]{}<>"])', r" \1 ", text)
    text = re.sub(r"(n't|'s|'m|'d|'ll|'re|'ve)(" + WS + r"|\Z)", r" \1\2", text)
    return [t for t in re.split(WS, text) if t]


def normalize_rule(text):
    return [w for w in re.split(WS, text.replace('"', "").lower()) if w]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokenizers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", tokenize_case_kept("t").alias("tok"), normalized_words("t").alias("norm"),
                    raw_tokens("t").alias("raw"), token_run_count("t").alias("runs")).collect()
    for row in got:
        assert row.tok == tokenize_rule(row.t), row.t
        assert row.norm == normalize_rule(row.t), row.t
        assert row.raw == row.t.split(" "), row.t
        assert row.runs == len([p for p in re.split(WS, row.t) if p]), row.t


def test_stop_list_is_the_classic_list():
    assert len(STOP_WORDS) == 127 and len(set(STOP_WORDS)) == 127
    assert STOP_WORDS[:3] == ("i", "me", "my") and STOP_WORDS[-3:] == ("don", "should", "now")


def id_rule(text):
    if text is None or not re.fullmatch(r"[0-9]+", text) or "\n" in text:
        return None
    value = int(text)
    return value if value < 2 ** 63 else None


def month_rule(text):
    import datetime as dt

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or "\n" in text:
        return None
    try:
        dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None
    return text[:7] if int(text[:4]) > 0 else None


def money_rule(text):
    from decimal import ROUND_HALF_UP, Decimal

    if text is None:
        return None
    bare = text.replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", bare) or "\n" in bare:
        return None
    value = Decimal(bare).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e10") else None


ID_ALPHABET = list("0123456789 -+.x\n") + ["４", "٣"]
DATE_TEXT = st.one_of(
    st.dates().map(lambda d: d.isoformat()),
    st.tuples(st.integers(1, 2100), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(alphabet=list("0123456789-/ \n"), max_size=12))
MONEY_TEXT = st.one_of(
    st.decimals(min_value=-10**11, max_value=10**11, places=3).map(lambda d: f"${d:,}"),
    st.text(alphabet=list("0123456789$,.-+ na/"), max_size=14))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ID_ALPHABET, max_size=21)), min_size=20, max_size=60),
       st.lists(st.one_of(st.none(), DATE_TEXT), min_size=20, max_size=60),
       st.lists(st.one_of(st.none(), MONEY_TEXT), min_size=20, max_size=60))
def test_ids_dates_and_money_follow_their_rules(spark, ids, dates, money):
    from staylens.functions.dates import month_key
    from staylens.functions.ids import digit_id
    from staylens.functions.money import money_to_decimal

    for values, fn, rule in ((ids, digit_id, id_rule), (dates, month_key, month_rule),
                             (money, money_to_decimal, money_rule)):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        for row in df.select("t", fn("t").alias("v")).collect():
            assert row.v == rule(row.t), repr(row.t)
