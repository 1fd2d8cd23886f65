"""Page text, archive fixity and quotation linking on small tables made up for the tests."""

from __future__ import annotations

from sensorlake.llm import fixity, page_text, quoting

PAGE = ('<html><head><title>T</title></head><body><nav><a href="/">Home page of ours</a></nav><div class="ad">Buy this thing now'
        '</div><article><h1>A &amp; B</h1><p>First\n  words<br>here<p>Second.</article><div class="comments">So nice to read</div>'
        '<footer>Contact us</footer></body></html>')


def test_main_text():
    costs = page_text.tag_costs([PAGE] * 3)
    assert page_text.main_text(PAGE, costs) == "A & B\n\nFirst words here\n\nSecond."
    assert page_text.main_text(PAGE.replace("article>", "div>"), costs) == "A & B\n\nFirst words here\n\nSecond."
    assert [page_text.main_text(p, costs) for p in (None, "", "<article></article>", "<p", "plain")] == ["", "", "", "<p", "plain"]


def test_fixity_audit_finds_every_fault(spark):
    rows = [(f"f{i % 2}", i * 1000, f"record {i}") for i in range(800)]
    other = [r for r in rows if r[1] != 5000] + [("f0", 7, "added")]
    other[100] = (*other[100][:2], "damaged")
    schema = "archive string, offset long, record string"
    a, b = spark.createDataFrame(rows + rows[:3], schema), spark.createDataFrame(other + [(None, 1, "x")], schema)
    found = {(r.archive, r.offset, r.fault) for r in fixity.audit(b, a, range_bytes=4000, fanout=4).collect()}
    assert found == {("f1", 5000, "missing"), ("f0", 7, "extra"), (*other[100][:2], "changed")}
    assert fixity.audit(a, a).count() == 0
    assert fixity.audit(a.limit(0), a.limit(0)).count() == 0


def test_messages_link_to_what_they_quote(spark):
    # Invented chat turns.
    rows = [(1, 0, "Shall we meet?\nAt noon?"), (1, 1, "> Shall we  meet?\n\nYes."), (1, 2, "Bob wrote:\n>> At noon?\n> yes.\nGood."),
            (1, 3, "> never said\nWhat?"), (2, 0, None), (1, 4, "> At noon?\nLate."), (1, 5, "> Late.\n> good.")]
    got = {(r.conversation, r.message): (r.parent, r.thread, r.depth, r.text) for r in quoting.link(
        spark.createDataFrame(rows, "conversation long, message long, text string")).collect()}
    assert got == {(1, 0): (None, 0, 0, "Shall we meet?\nAt noon?"), (1, 1): (0, 0, 1, "Yes."), (1, 2): (1, 0, 2, "Good."),
                   (1, 3): (None, 3, 0, "What?"), (2, 0): (None, 0, 0, ""), (1, 4): (0, 0, 1, "Late."), (1, 5): (2, 0, 3, "")}


def test_threads_of_any_length(spark):
    parent = {(c, m): m - 1 - (m % 3 == 0 and m > 3) for c, n in ((1, 45), (2, 3)) for m in range(1, n) if m != 20}
    rows = [(*key, p) for key, p in parent.items()]

    def top(c, m):
        return (m, 0) if (c, m) not in parent else (lambda t, d: (t, d + 1))(*top(c, parent[c, m]))

    found = quoting.threads(spark.createDataFrame(rows, "conversation long, message long, parent long")).collect()
    assert {(r.conversation, r.message): (r.thread, r.depth) for r in found} == {key: top(*key) for key in parent}
    assert len(found) == len(parent)
