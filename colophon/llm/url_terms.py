"""The default vocabulary of the URL filter: adult content, gambling, drugs, fraud and piracy."""

from dataclasses import dataclass


@dataclass(frozen=True)
class UrlTerm:
    """A word or space-separated phrase to match in URLs.

    Attributes:
        weight: The amount a soft term adds to a URL's score.
        strict: Whether a single match blocks the URL.
        inside: Whether the term also matches as a substring of a longer word.
    """

    text: str
    weight: float = 0.0
    strict: bool = False
    inside: bool = False


# Safe to match as substrings because no benign word contains them.
_STRICT_SUBSTRING_TERMS = """
    freeporn, pornvideo, porntube, sexcam, sexvideo, sexchat, camgirl, hentai, gangbang, blowjob,
    onlinecasino, casinobonus, freespins, buyviagra, cheapviagra
"""
_STRICT_TERMS = """
    porn, porno, xxx, milf, bdsm, nsfw, warez, keygen, live sex, sex cam, adult video,
    online casino, free bets, cheap pills, no prescription, payday loans, replica watches,
    fake passport, essay mill, buy followers
"""
# Terms that also have benign uses, grouped by weight.
_SOFT_TERMS_BY_WEIGHT = {
    0.75: """
        casino, casinos, roulette, blackjack, jackpot, sportsbook, bookmaker, viagra, cialis,
        escort, escorts, erotic, nude, nudes, fetish, hookup, payday, nulled, spam
    """,
    0.5: """
        adult, sex, sexy, naked, babes, cams, webcam, dating, bet, bets, betting, poker, slots,
        gambling, lottery, pills, pharmacy, steroids, loans, forex, replica, torrent, torrents,
        crack, cracked, backlinks, clickbait, popunder, ads
    """,
    0.25: """
        free, cheap, win, bonus, prize, cash, discount, hot, girls, singles, download, serial,
        click, track, farm, x
    """,
}


def _listed(text: str) -> list[str]:
    return [entry.strip() for entry in text.split(",")]


VOCABULARY = (
    *(
        UrlTerm(text, strict=True, inside=True)
        for text in _listed(_STRICT_SUBSTRING_TERMS)
    ),
    *(UrlTerm(text, strict=True) for text in _listed(_STRICT_TERMS)),
    *(
        UrlTerm(text, weight)
        for weight, texts in _SOFT_TERMS_BY_WEIGHT.items()
        for text in _listed(texts)
    ),
)
