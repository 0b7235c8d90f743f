"""Pages whose markup is broken or lopsided take time and give text in proportion to their size."""

from __future__ import annotations

import time

import pytest

from ledgerlens.llm.pages import render

BROKEN = {
    "tags that never end": "<a " * 100_000,
    "one tag of many": "<a " * 100_000 + ">x",
    "unclosed quotes": '<a b="' * 100_001,
    "quotes around tag ends": '<a b="x> ' * 50_001 + "y",
    "unclosed comments": "<!--" * 80_000,
    "no tag at all": "<" * 300_000,
}


@pytest.mark.parametrize("name", BROKEN)
def test_broken_tags_are_read_once(name):
    start = time.process_time()
    assert len(render(BROKEN[name])) <= len(BROKEN[name])
    assert time.process_time() - start < 2


def test_wide_and_long_cells_run_over():
    long = "w" * 20_000
    page = f"<table><tr><td>{long}<td>x" + "<tr><td>a<td>b" * 2000 + "</table>"
    assert render(page) == f"{long}  x\n" + "\n".join(["a  b"] * 2000)
    many = "<table><tr>" + "<td>a" * 500 + "<td>" + "b<br>" * 5000 + "</table>"
    assert len(render(many)) < 40 * len(many)


def test_merged_cells_keep_later_cells_in_their_columns():
    page = "<table><tr><td colspan=2>Both<td>C<tr><td rowspan=2>tall<td>b1<td>c1<tr><td>b2<td>c2<tr><td>d<td colspan=x>e<td>f</table>"
    assert render(page) == "Both      C\ntall  b1  c1\n      b2  c2\nd     e   f"
    huge = "<table>" + "<tr><td rowspan=60000 colspan=60000>a<td>b" * 300
    assert len(render(huge)) < 10 * len(huge)


def test_numbered_lists_begin_where_they_say():
    assert render("<ol start=3><li>x<li value=7>y<li>z</ol><ol start=-1><li>a<li>b") == "3. x\n7. y\n8. z\n\n-1. a\n0. b"


def test_depth_of_indents_is_a_parameter():
    page = "<ul><li>" * 4 + "deep"
    assert render(page) == "- - - - deep" and render(page, indents=2) == "- - deep"


def test_text_only_elements_and_odd_attributes():
    assert render("<textarea>a <b> &amp; b</textarea><p title=it's>x</p><p title='a>b' hidden>no</p>y") == "a <b> & b\n\nx\n\ny"
    assert render("1 < 2 <3 <?no?> <!doctype x> </ b> &lt;i&gt;") == "1 < 2 <3 <i>"
