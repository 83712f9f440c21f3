"""Articles survive missing end tags, wrappers with misleading names, and links of their own."""

import pytest

from voltide.llm import page_text

LINE = "A long sentence of the article with many words in it, so that it reads like prose."
MENU = "<nav><ul><li><a href=x>Home</a><li><a href=y>News today</a></ul></nav>"
FOOT = "<footer>&copy; Site</footer>"
BODY = f"<h1>Title</h1><p>{LINE}</p><p>{LINE}</p>"
WHOLE = ["Title", LINE, LINE]

PAGES = {
    "no end of head": (f"<html><head><title>t</title><meta charset=utf-8><body>{MENU}<article>{BODY}</article>{FOOT}", WHOLE),
    "wrapper without a sidebar": (f"{MENU}<div class='layout no-sidebar'>{BODY}</div>{FOOT}", WHOLE),
    "wrapper named like an aside": (f"{MENU}<div class='sidebar-right'>{BODY}</div>{FOOT}", WHOLE),
    "form around the page": (f"<form>{MENU}<div>{BODY}</div>{FOOT}</form>", WHOLE),
    "open hidden paragraph": (f"{MENU}<article><h1>Title</h1><p hidden>unseen<p>{LINE}</p><p>{LINE}</p></article>{FOOT}", WHOLE),
    "open hidden span": (f"{MENU}<article><h1>Title</h1><div><span hidden>unseen</div><p>{LINE}</p><p>{LINE}</p></article>{FOOT}", WHOLE),
    "open hidden item": (f"{MENU}<article>{BODY}<ul><li hidden>unseen<li>{LINE}</ul></article>{FOOT}", [*WHOLE, LINE]),
    "hidden elements in each other": (f"{MENU}<article><div hidden><div>unseen</div>unseen</div>{BODY}</article>{FOOT}", WHOLE),
    "paragraph that is a link": (f"{MENU}<article>{BODY}<p><a href=z>Read the whole report here</a></p></article>{FOOT}", [*WHOLE, "Read the whole report here"]),
    "open link": (f"{MENU}<article><h1>Title</h1><p><a href=z>{LINE}</p><p>{LINE}</p></article>{FOOT}", WHOLE),
    "comments behind the article": (f"{MENU}<div>{BODY}</div><div class=comments><p>{LINE}</p><p>{LINE}</p><p>{LINE}</p></div>{FOOT}", WHOLE),
    "comments alone": (f"{MENU}<div class=comments><h2>Comments</h2><p>{LINE}</p></div>{FOOT}", [""]),
}


@pytest.fixture(scope="module")
def model():
    return page_text.fit([f"{MENU}<div class=ad>Buy now.</div><article><h1>Title {i}</h1><p>{LINE}</p><p>Short one.</p></article>{FOOT}" for i in range(60)])


@pytest.mark.parametrize("name", PAGES)
def test_article_is_kept_whole(model, name):
    source, expected = PAGES[name]
    assert model.text(source).split("\n\n") == expected
