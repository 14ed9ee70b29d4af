import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.pseudonyms import Permutation, Pseudonymiser, luhn_digit, pseudonymise

KEY = b"a key made up for the test"
# Invented values: a valid card number, one with a wrong check digit, a phone number, an address, dates, an account and a secret.
PRIVATE = ["4111 1111 1111 1111", "+1 (017) 555-7713", "102.181.51.64", "1987-02-28", "28.02.1987", "GB82 WEST 1234 5698 7654 32", "jane.doe7@mail7.example.com", 'token = "cf1d64a9a4cd9723e1f4eafc27395915e6868ffa"', "078-05-1120"]
PLAIN = ["4111111111111112", "2026-13-40", "1.2.3", "version 10.2", "999.1.1.1", "in 1987 and 12345", "a@b"]


def test_permutations_are_reversible_and_move_everything():
    for size in (2, 3, 10, 97, 1000):
        p = Permutation(KEY, "x", size)
        out = [p.forward(i) for i in range(size)]
        assert sorted(out) == list(range(size)) and all(i != x for i, x in enumerate(out))
        assert [p.backward(x) for x in out] == list(range(size))


def test_formats_are_kept_and_values_reversed():
    there, back = Pseudonymiser(KEY), Pseudonymiser(KEY, backward=True)
    shape = lambda s: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", s)))
    for value in PRIVATE:
        new, found = there.replace(f"x {value}, y")
        assert value not in new and sum(found.values()) == 1, value
        if not value.startswith(("102", "token")):
            assert shape(new) == shape(f"x {value}, y")
        assert back.replace(new)[0] == f"x {value}, y"
    card = re.sub(r"\D", "", there.replace(PRIVATE[0])[0])
    assert luhn_digit(card[:-1]) == card[-1] and card == there.replace(PRIVATE[0].replace(" ", ""))[0]
    for value in PLAIN:
        assert there.replace(f"x {value} y") == (f"x {value} y", {})


def test_values_followed_by_other_numbers():
    # Invented values: cards before a security code, an expiry date or an amount, neighbouring dates, an account before a word.
    there = Pseudonymiser(KEY)
    own = lambda kind, value: there.value(kind, value)
    card, date = "4111 1111 1111 1111", "2021-03-04"
    plain = card.replace(" ", "")
    for text, values in {
        f"{card} 123": [("card", card)],
        f"{plain} 12/27": [("card", plain)],
        f"{plain}-123": [("card", plain)],
        f"17 {card} 99": [("card", card)],
        f"{date} 2021-03-05": [("date", date), ("date", "2021-03-05")],
        f"{date}-2021-03-05": [("date", date), ("date", "2021-03-05")],
        f"078-05-1120 {date}": [("national", "078-05-1120"), ("date", date)],
        "GB82 WEST 1234 5698 7654 32 AND 1234": [("iban", "GB82 WEST 1234 5698 7654 32")],
    }.items():
        expected = text
        for kind, value in values:
            expected = expected.replace(value, own(kind, value))
        new, found = there.replace(f"x {text} y")
        assert new == f"x {expected} y" and sum(found.values()) == len(values), text


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("0123456789.-+() @ab:/\"'="), max_size=60))
def test_any_text_can_be_reversed_value_by_value(text):
    there, back = Pseudonymiser(KEY), Pseudonymiser(KEY, backward=True)
    for kind, value in (("card", "5500005555555559"), ("phone", "+44 20 7946 0958"), ("date", "2001-09-09")):
        assert back.value(kind, there.value(kind, value)) == value
    there.replace(text)


def test_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "id 078-05-1120", "x"), (3, "id 078-05-1120", "x"), (4, "a" * 200_000, "")], "doc_id long, text string, private_values string")
    rows = pseudonymise(docs, KEY).collect()
    assert [len(r.text) if r.text is not None else None for r in rows] == [None, 0, 14, 14, 200_000]
    assert rows[2] == rows[3] and rows[2].private_values == {"national": 1}
    assert pseudonymise(docs.limit(0), KEY).count() == 0


def test_no_part_of_a_long_secret_stays():
    there, back = Pseudonymiser(KEY), Pseudonymiser(KEY, backward=True)
    for length in (40, 1024, 16_384):
        secret = ("0123456789abcdef" * (length // 16 + 1))[:length]
        new = there.replace(f'key = "{secret}"')[0]
        same = sum(a == b for a, b in zip(new[7:-1], secret, strict=True))
        assert same < length / 16 + 5 * length**0.5 / 4 + 5 and back.replace(new)[0] == f'key = "{secret}"'


def test_secrets_addresses_and_times_in_other_forms():
    # Invented values: secrets without quotes or not hexadecimal, a longer address, and a date with a time of day.
    there, back = Pseudonymiser(KEY), Pseudonymiser(KEY, backward=True)
    for text, private in {
        "token=cf1d64a9a4cd9723e1f4eafc27395915": "cf1d64a9a4cd9723e1f4eafc27395915",
        "password: 'Xk29-qqLm_77Zt0pWw'": "Xk29-qqLm_77Zt0pWw",
        "API_KEY = QUJDREVGR0hJSktMTU5PUA12==": "QUJDREVGR0hJSktMTU5PUA12",
        "from 2001:db8:85a3::8a2e:370:7334 today": "2001:db8:85a3::8a2e:370:7334",
        "born 1987-02-28T10:00:00Z": "1987-02-28",
    }.items():
        new, found = there.replace(f"x {text} y")
        assert private not in new and sum(found.values()) == 1, text
        assert back.replace(new)[0] == f"x {text} y"
    for text in ("the key: understandingly", "at 10:20:30", "std::vector", "a token = short1", "::"):
        assert there.replace(text) == (text, {})
