"""Main text within elements whose class names resemble those of menus and adverts. All pages are made up."""

import random

import pytest

from feedpulse.llm.main_text import PageModel, best_stretch

WORDS = "one two three four five six seven eight nine ten " * 5


@pytest.mark.parametrize("name", ["has-sidebar", "elementor-widget", "menu"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_marked_wrappers_keep_their_text(name, inner):
    page = f'<body><div class="{name}"><{inner}><p>{WORDS}</p></{inner}></div></body>'
    assert PageModel().extract(page) == WORDS.strip()


def test_article_header_with_a_class_keeps_its_title():
    page = f'<article><header class="entry-header"><h1>Title</h1></header><p>{WORDS}</p><div class="ad">no</div></article>'
    assert PageModel().extract(page) == "Title " + WORDS.strip()


def test_scan_finds_the_best_of_all_stretches():
    chance = random.Random(4)
    for size in range(40):
        gains = [chance.choice([0, 0, 1, 3, 9]) for _ in range(size)]
        costs = [chance.choice([0.5, 2, 4]) for _ in range(size)]
        sums = {(a, b): sum(gains[a:b]) - sum(costs[a : b - 1]) for a in range(size) for b in range(a + 1, size + 1)}
        best, start, end = best_stretch(gains, costs)
        assert best == max([0, *sums.values()]) == sums.get((start, end), 0)


def test_class_name_that_only_mentions_a_notice_keeps_its_text():
    page = f'<article><p>{WORDS}</p><div class="notice-board-history"><p>kept</p></div><p>end</p></article>'
    assert PageModel().extract(page) == WORDS + "kept end"


@pytest.mark.parametrize("name", ["tracking-box", "adSlot ad-slot", "sponsor", "post-footer", "css-1ad2 ads"])
def test_closing_advert_is_left_out_without_an_article_element(name):
    page = f'<body><div><h1>Title</h1><p>{WORDS}</p><p>{WORDS}</p></div><div class="{name}">Buy one now for less</div></body>'
    assert PageModel().extract(page) == "Title " + WORDS + WORDS.strip()


def test_form_controls_in_an_article_are_left_out():
    page = f'<article><p>{WORDS}</p><button type="button">Show more</button><p>end</p></article>'
    assert PageModel().extract(page) == WORDS + "end"


def test_generated_class_names_say_nothing():
    page = f'<div class="x1ad9k css-3ad7"><p>{WORDS}</p></div><div class="menu"><a href="/">no</a></div>'
    assert PageModel().extract(page) == WORDS.strip()


@pytest.mark.parametrize("head", ['<div id="header">', '<header>', '<div class="site-header">'])
def test_page_headers_are_left_out(head):
    page = f'<body>{head}Our site, day by day</{head[1:].split()[0].strip(">")}><h1>Title</h1><p>{WORDS}</p></body>'
    assert PageModel().extract(page) == "Title " + WORDS.strip()
