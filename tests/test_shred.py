"""XML shredding of made-up event cells into literal expected rows."""

import pytest

from touchline.operators import shred
from touchline.schemas import EVENT_KEYS

BARE = (7, 1, "goal", None, None, None, None, None, None, None, None, None)
FULL = (
    "<value><comment>n</comment><id>5</id><subtype>header</subtype><goal_type>p</goal_type><player1>31</player1><player2>32</player2><team>10</team>"
    "<elapsed>45</elapsed><elapsed_plus>2</elapsed_plus><coordinates><value>21</value><value>64</value></coordinates></value>"
)

# Cell, its incident rows, number of quarantined cells.
CELLS = [
    (None, [], 0),
    ("   ", [], 0),
    ("abc", [], 0),
    ("<goal />", [], 0),
    ("<value><id>1</id></value>", [BARE], 0),
    ("<goal><value><id>1</id></value></goal>", [BARE], 0),
    ("\n<goal><value><id>1</id></value></goal>\n", [BARE], 0),
    ("<goal><value><id>x</id></value><value><team>3</team></value></goal>", [], 0),
    ("<goal><value><id>1</id><id>2</id></value></goal>", [BARE], 0),
    ('<goal a="1"><value><id>1</id></value></goal>', [], 0),
    ("<goal><value><id>1</id></value><value></goal>", [], 1),
    (f"<goal>{FULL}<value><id>1</id></value></goal>", [(7, 5, "goal", "p", "header", 31, 32, 10, 21, 64, 45, 2), BARE], 0),
    ("<goal><value><id>1</id><subtype> s </subtype></value></goal>", [(7, 1, "goal", " s ", None, *[None] * 7)], 0),
    ("<goal><value><id>1</id><subtype>s</subtype><goal_type/></value></goal>", [(7, 1, "goal", "s", None, *[None] * 7)], 0),
    ("<goal><value><id>1</id><player1>p9</player1><elapsed>4.5</elapsed></value></goal>", [BARE], 0),
    ("<goal><value><id>1</id><coordinates><value>8</value></coordinates></value></goal>", [(7, 1, "goal", None, None, None, None, None, 8, None, None, None)], 0),
]


def test_cells(spark):
    """All cells at once, told apart by their match id."""
    cells = spark.createDataFrame([(k, c[0]) for k, c in enumerate(CELLS)], "id long, goal string")
    parsed = shred.shred_matches(cells, ["goal"]).persist()
    rows = [tuple(r) for r in shred.explode_incidents(parsed, ["goal"]).collect()]
    bad = [tuple(r) for r in shred.bad_cells(parsed).collect()]
    for k, (cell, expected, n_bad) in enumerate(CELLS):
        assert sorted((r[1:] for r in rows if r[0] == k), key=str) == sorted((r[1:] for r in expected), key=str), cell
        assert [b for b in bad if b[0] == k] == [(k, "goal", (cell or "")[:100])] * n_bad, cell


@pytest.mark.parametrize("key", EVENT_KEYS)
def test_every_key_reads_its_own_type_tag(spark, key):
    tags = "".join(f"<{k}_type>{k}</{k}_type>" for k in EVENT_KEYS)
    cell = spark.createDataFrame([(1, f"<value><id>4</id>{tags}</value>")], f"id long, {key} string")
    assert [r.subtype1 for r in shred.explode_incidents(shred.shred_matches(cell, [key]), [key]).collect()] == [key]


def test_each_cell_is_parsed_once(spark):
    """Filters and projections on parsed fields must not repeat the parse; the second call looks for a second root."""
    cells = spark.createDataFrame([(k, c[0]) for k, c in enumerate(CELLS)], "id long, goal string")
    incidents = shred.explode_incidents(shred.shred_matches(cells, ["goal"]), ["goal"]).filter("elapsed is not null and type <> 'card' and subtype1 = 'p'")
    plan = incidents._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("from_xml(") <= 2
    assert [r.id for r in incidents.collect()] == [5]
