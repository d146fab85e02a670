"""Pages whose markup misleads; all of them are made up for the test."""

import time

import pytest

from starloom.llm.page_text import main_text

LONG = [f"This is sentence {i}, and as such, it says something; then it ends. " * 6 for i in range(6)]
TEXTS = [text.strip() for text in LONG]
MENU = "<nav><a>Home</a> <a>News</a></nav>"
NOTICE = '<div class="cookie-notice">We use cookies, as you know.</div>'


def paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("wrapper", ['<form action="x">', '<div class="content side">', '<div id="search-results" hidden>', '<form><div class="menu page">'])
def test_a_wrapper_around_the_page_is_kept(wrapper):
    page = f"<body>{MENU}{wrapper}<h1>Title</h1>{paragraphs(*LONG[:2])}{NOTICE}<form><p>Your name</p></form></body>"
    assert main_text(page) == "\n".join(["Title", *TEXTS[:2]])
    assert main_text(f"<body>{wrapper}{paragraphs(*LONG[:2])}").split("\n") == TEXTS[:2]


def test_all_articles_and_text_beside_them():
    page = f"<body>{MENU}<article>{paragraphs(LONG[0], 'Short.')}</article><article>{paragraphs(LONG[1])}</article>{NOTICE}</body>"
    assert main_text(page) == "\n".join([TEXTS[0], "Short.", TEXTS[1]])
    beside = f"<body>{MENU}<article>{paragraphs(*LONG[:4])}</article><div>{paragraphs(LONG[4])}</div>{NOTICE}<footer>Imprint</footer></body>"
    assert main_text(beside) == "\n".join(TEXTS[:5])


def test_comments_longer_than_the_article_go():
    page = f"<article><h1>T</h1>{paragraphs(LONG[0])}</article><section class=comments><article>{paragraphs(*LONG[1:])}</article></section>"
    assert main_text(page) == f"T\n{TEXTS[0]}"


@pytest.mark.parametrize("part", ["<div>word ", '<a href="x ', "<p ", "<script ", "</x>text", "<div><p>a<b>", "<!-- ", "<li class='menu'>a", "<form><h1>a"])
def test_long_broken_pages_take_time_in_proportion(part):
    took = []
    for size in (60_000, 240_000):
        began = time.process_time()
        main_text(part * (size // len(part)))
        took.append(time.process_time() - began)
    assert took[1] < 10 * took[0] + 0.5


def test_quotes_and_tags_in_attributes():
    page = f'<article><p title="a > b" data-x=\'<p>no</p>\'>{LONG[0]}</p><p class="open>{LONG[1]}</p><p>a < b</p></article>'
    assert main_text(page) == "\n".join([*TEXTS[:2], "a < b"])
