"""Markup as it is found on real pages: unclosed and self-closing elements, tables, site headers."""

import time

import pytest

from surgewatch.llm import main_text

TEXT = "Running text of the article. " * 9
FOOTER = "<footer>About us</footer></body></html>"


def page_text(body):
    page = f"<html><body>{body}{FOOTER}"
    return main_text.main_text(page, main_text.best_container(main_text.blocks(page)))


@pytest.mark.parametrize("before", [
    '<nav><svg class="logo"/>Home</nav>', "<nav><iframe src='/x'/>Home</nav>", "<nav><button>Menu</nav>",
    "<button>Menu<button>Search</button>", '<div class="site-header">Our paper, since 1901</div>',
    '<div><svg><path d="M0"/></svg></div>', "<select><option>One", "<video src='/v'>"])
def test_what_stands_before_an_article_hides_nothing_of_it(before):
    assert page_text(f"{before}<div><p>{TEXT}</p><p>The <svg/>end.</p></div>") == f"{TEXT.strip()}\n\nThe end."


def test_script_without_an_end_hides_the_rest():
    assert page_text(f"<p>{TEXT}</p><script>var a = '<p>no text</p>'") == TEXT.strip()


def test_long_table_without_end_tags_takes_linear_time():
    cells = "".join(f"<tr><td>Cell {i} of a long table<td>and more" for i in range(10_000))
    start = time.process_time()
    text = page_text(f"<article><p>{TEXT}</p><table>{cells}</table></article>")
    assert text.count("\n\n") == 20_000 and text.endswith("and more")
    assert time.process_time() - start < 20
