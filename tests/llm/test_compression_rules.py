import base64
import random
import re

from gustline.llm.compression_rules import judge_texts


def prose(words: int, seed: int) -> str:
    # Invented words of natural lengths, the short ones frequent.
    draw = random.Random(seed)
    known = ["".join(draw.choices("etaoinshrdlucm", k=draw.randint(2, 9))) for _ in range(6000)]
    return " ".join(draw.choices(known, [1 / (i + 30) for i in range(6000)], k=words))


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        copies += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again)


def test_counts_equal_those_made_by_hand(spark):
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "A b c a b c", "x x x x", "é|ü ß <#>  z\x1cq\x85w", "l\nl\n \n \nl \nl", "a a a b\r\na a a b", prose(120, 1)]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    rows = {r.doc_id: r for r in judge_texts(table).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(text), repr(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert judge_texts(table.limit(0)).count() == 0
    assert judge_texts(table.union(table)).count() == 2 * len(texts)


def test_keeps_prose_and_rejects_what_repeats_or_is_noise(spark):
    noise = base64.b64encode(random.Random(4).randbytes(30_000)).decode()
    words = [noise[i : i + 60] for i in range(0, len(noise), 60)]
    template = "\n".join(f"Item {i} of the list was sold at the usual price to customer number {i * 7}" for i in range(400))
    good = {f"prose {n}": prose(n, n) for n in (60, 200, 1000, 5000, 200_000)}
    bad = {"noise": " ".join(words), "template": template, "half noise": prose(3000, 2) + " " + " ".join(words[:300]), "half template": prose(2500, 3) + template[:15_000]}
    table = spark.createDataFrame(list({**good, **bad}.items()), "doc_id string, text string")
    rows = {r.doc_id: r for r in judge_texts(table).collect()}
    assert [name for name in good if not rows[name].kept] == []
    assert [name for name in bad if rows[name].kept] == []
    assert not any(rows[name].base_failed for name in ("noise", "half noise"))
