import random

from gustline.llm.url_filter import judge_urls

ALLOW, BLOCK = ["good.example/en/", "org/"], ["good.example/", "net/"]


def test_rules_and_model(spark):
    draw = random.Random(1)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(8))
    # Invented addresses: accepted sites use other letters than rejected ones.
    rows = [(f"https://{word('abcde')}.org/{i}", True) for i in range(400)] + [(f"http://{word('vwxyz')}.net/{i}", False) for i in range(400)]
    unruled = [(f"https://{word('abcde')}.com/{i}", True) for i in range(100)] + [(f"http://{word('vwxyz')}.com/{i}", False) for i in range(100)]
    odd = [None, "", "no scheme", "HTTPS://WWW.Good.Example/en/x?y", "x://good.example/de", "x://good.example", "a://b.net?c://d/e", "x://é.org/#f", "x://" + "a" * 50_000]
    urls = [u for u, _ in rows + unruled] + odd
    table = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(table, ALLOW, BLOCK).collect()}
    assert len(got) == len(urls)
    assert sum((got[800 + i].verdict == "allow") == good for i, (_, good) in enumerate(unruled)) > 190
    tail = [tuple(got[1000 + i])[1:4] for i in range(8)]
    assert tail == [("", "", None)] * 3 + [("www.good.example", "/en/x", "good.example/en/"), ("good.example", "/de", "good.example/"), ("good.example", "", None), ("b.net", "", None), ("é.org", "/", "org/")]
    assert got[1003].verdict == "allow" and got[1004].verdict == "block"


def test_without_training_rows(spark):
    table = spark.createDataFrame([(1, "a://b.com/"), (1, "a://b.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(table, ALLOW, BLOCK).collect()] == ["allow", "allow"]
    assert judge_urls(table.limit(0), ALLOW, BLOCK).count() == 0
