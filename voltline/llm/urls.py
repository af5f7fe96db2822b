"""Judge page addresses by host rules and a weighted vocabulary.

Rules name a host and a path prefix and cover the host's subdomains; the longest fitting rule decides. Where no rule
fits, one Aho-Corasick pass over the address counts vocabulary terms that stand as whole words: one strict term, or
several different soft terms, block the page. Terms that also name films, medicines or trades are strict in the host only,
where they say what a site is about; further on they are soft.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def compounds(first: str, second: str) -> tuple[str, ...]:
    """Every word of the first list followed by every word of the second, with a hyphen and without."""
    return tuple(a + joint + b for a in first.split() for b in second.split() for joint in ("-", ""))


# Terms that mark spam, adult or gambling sites wherever they stand as words in an address. Words like "adult" or "slot"
# have harmless uses too, so they are strict only in company.
STRICT_TERMS = (
    *"porn porno pornos porns pornography pornographic pornographie pornografia pornstar pornstars xxx xxxx nsfw x-rated hardcore "
     "softcore hentai milf milfs bdsm camgirl camgirls blowjob blowjobs creampie gangbang gangbangs handjob handjobs escort-service "
     "escort-services escort-girl escort-girls callgirl callgirls call-girl call-girls onlyfans upskirt upskirts adults-only "
     "erotic-stories".split(),
    *compounds("adult adults", "x xx cam cams chat chats content contents dating dvd dvds entertainment film films friend "
               "friendfinder fun game games movie movies photo photos pic pics pictures sex shop shops site sites star stars "
               "stories store stores toy toys tube video videos web webcam webcams"),
    *compounds("sex", "cam cams chat chats dating film films movie movies pics shop shops site sites tape tapes toy toys tube video "
               "videos webcam webcams"),
    *compounds("nude naked", "cam cams celebs celebrities girl girls men pics photos teens video videos woman women"),
    *compounds("online free live sports sport football bonus", "bet bets betting casino casinos gambling poker roulette slots wager wagers"),
    *"warez keygen keygens cheap-pills spam-farm spam-farms link-farm link-farms linkfarm linkfarms".split(),
)
# Terms that are strict in the host and soft behind it, each with its forms.
HOST_TERMS = ("casino casinos", "gambling gambler gamblers", "roulette", "blackjack", "baccarat", "sportsbook sportsbooks",
              "bookmaker bookmakers bookie bookies", "jackpot jackpots", "apuestas", "tragamonedas", "gluecksspiel", "sportwetten",
              "slot-machine slot-machines slotmachine slotmachines", "viagra", "cialis", "levitra", "xanax", "tramadol",
              "diet-pills", "payday-loan payday-loans", "escorts", "striptease stripteases stripper strippers",
              "erotica erotik erotique")
# Terms that are harmless alone but not in company, each with its forms.
SOFT_TERMS = ("adult adults", "bet bets betting bettor bettors", "bonus bonuses", "cheap cheaper cheapest", "crack cracks cracked",
              "dating", "discount discounts discounted", "erotic", "escort", "loan loans", "lottery lotteries lotto",
              "naked", "nude nudes nudity", "pharmacy pharmacies", "pill pills", "poker", "replica replicas", "sex sexy sexual",
              "slot slots", "spam spams spammer spammers spammy", "wager wagers wagering", "win wins winner winners winning")
SOFT_HITS = 2  # different soft terms that block a page
# A-Z in lower case, and a hyphen for all that joins words as it does; the length stays.
JOINTS = str.maketrans(string.ascii_uppercase + "_+.", string.ascii_lowercase + "---")
HOST_END = re.compile(r"[/?#]|\Z")


def host_of(url: Column) -> Column:
    """The lower-cased part between the first `://` and the next `/`, `?` or `#`; empty without `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_fits(host: Column, path: Column, rule: Rule) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def vocabulary_verdict(strict: Iterable[str], in_host: Iterable[str], soft: Iterable[str], soft_hits: int):
    """A vectorised function from address to verdict. The forms of a term, separated by spaces, count as one.

    Each term is kept with the part of an address in which it is strict.
    """
    terms = {form: (len(form), part, term) for part, group in (("none", soft), ("host", in_host), ("all", strict))
             for term in group for form in term.split()}

    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for form, meaning in terms.items():
            automaton.add_word(form, meaning)
        automaton.make_automaton()

        def verdict(url: str | None) -> str:
            if not url or not terms:
                return "allow"
            text = url.replace("%20", "-").translate(JOINTS)
            host_end = HOST_END.search(text, text.find("://") + 3 if "://" in text else 0).start()
            found = set()
            for end, (length, strict_in, term) in automaton.iter(text):
                start = end - length + 1
                if (start and text[start - 1].isalnum()) or text[end + 1 : end + 2].isalnum():
                    continue
                if strict_in == "all" or (strict_in == "host" and end < host_end):
                    return "block"
                found.add(term)
            return "block" if len(found) >= soft_hits else "allow"

        for batch in urls:
            yield batch.map(verdict, na_action=None).astype(object)

    return F.pandas_udf(judge, "string")


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[Rule] = RULES, strict: Sequence[str] = STRICT_TERMS,
               in_host: Sequence[str] = HOST_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row; columns of those names are replaced.

    A null address, or one without `://`, has an empty host and path, fits no rule and is judged by its terms; a null
    or empty one is allowed. Repeated rows are judged alike. `rule` is null where the vocabulary decided.
    """
    verdict = vocabulary_verdict(strict, in_host, soft, soft_hits)
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [(rule, rule_fits(F.col("host"), F.col("path"), rule)) for rule in by_length]
    found, decided = F.lit(None).cast("string"), F.col("_terms")
    for rule, test in reversed(fits):
        found = F.when(test, F.lit(rule.host + rule.path)).otherwise(found)
        decided = F.when(test, F.lit(rule.verdict)).otherwise(decided)
    return (pages.withColumn("_terms", verdict(F.col(url)))
            .withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
            .withColumns({"rule": found, "verdict": decided}).drop("_terms"))
