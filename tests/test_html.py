"""Pages of plain tags are parsed into the same trees as by the standard library's tokenizer."""

import pytest

from gridcast.sources import html as H
from gridcast.sources import pages


def flat(node):
    return node.tag, node.attrs, node.start, node.end, [c if isinstance(c, str) else flat(c) for c in node.children]


# made-up markup, partly broken on purpose
@pytest.mark.parametrize("page", [
    "<p>a<p>b", "<table><tr><td>1<td>2<tr><td>x</table>z", "<b>x</i>y</b>", "a &amp; b <br/> c", "<table><td></div></table></div>",
    "<!DOCTYPE html><SCRIPT>a&amp;b</SCRIPT>x", '<div class="a&quot;b" CLASS="c">t', "<td>un", "<br></br>", "text & more", "",
    "<title>a &lt; b</title>", "&notit; <b>&#x41</b> &am", "<b></b >x"])
def test_plain_pages(page):
    assert flat(H.parse_plain(page)) == flat(H.parse_any(page))


@pytest.mark.parametrize("page", ["<a href='x'>q</a>", "x < y <b>1</b>", "<!-- <b> -->", "<script>a<b</script>", "<textarea>a"])
def test_other_pages_are_left_to_the_tokenizer(page):
    assert H.parse_plain(page) is None
    assert flat(H.parse(page)) == flat(H.parse_any(page))


def test_parsed_rows_leave_a_task_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(pages, "PARSED_AT_ONCE", 100)
    html = "<table class='statistics scrollable'><tr><td>x</td></tr></table>"
    rows = spark.range(10).selectExpr("id as page_id", f'"{html}" as html').coalesce(1)
    schema = pages.StructType.fromDDL(pages.STAT_TABLE_SCHEMA)
    parts = list(pages._map_pages(pages._stat_table, [], schema)(rows.toArrow().to_batches()))
    assert [p.num_rows for p in parts] == [2] * 5
    assert pages.extract_stat_rows(rows).where("row_no = 1 and body_rows = 1 and cells[0] = 'x'").count() == 10
