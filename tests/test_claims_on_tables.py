"""Claim jobs on the stored tables, against independent Python versions."""

import html
import re

import regex

from hoaxtrail.functions.text import STRIPPED_MARKS
from hoaxtrail.plans import claim_jobs
from hoaxtrail.sources.tables import read_table

TAG = re.compile(r"<(/?)([a-zA-Z0-9]+)([^>]*)>", re.S)


def attr(attrs, name):
    m = re.search(name + r'\s*=\s*"([^"]*)"', attrs) or re.search(name + r"\s*=\s*'([^']*)'", attrs)
    return None if m is None else html.unescape(m.group(1))


def tokens_outside_scripts(page):
    page = re.sub(r"<(script|style)\b.*?</\1>", "", page, flags=re.S | re.I)
    return page, list(TAG.finditer(page))


def headlines_by_regex(page):
    page, tags = tokens_outside_scripts(page)
    out, start, depth = [], None, 0
    for m in tags:
        closing, name, attrs = m.group(1) == "/", m.group(2).lower(), m.group(3)
        if name != "h2":
            continue
        if not closing:
            if start is None and "article-link-title" in (attr(attrs, "class") or "").split():
                start, depth = m.end(), 1
            elif start is not None:
                depth += 1
        elif start is not None:
            depth -= 1
            if depth == 0:
                inner = re.sub(r"<[^>]*>", "", page[start : m.start()])
                out.append(html.unescape(inner))
                start = None
    return out


def links_by_regex(page):
    page, tags = tokens_outside_scripts(page)
    links, depth, inside = [], 0, None
    for m in tags:
        closing, name, attrs = m.group(1) == "/", m.group(2).lower(), m.group(3)
        if inside is None:
            if name == "div" and not closing and attr(attrs, "class") == "article-links-wrapper list-view":
                inside, depth = True, 1
            continue
        if name == "div":
            depth += -1 if closing else (0 if attrs.rstrip().endswith("/") else 1)
            if depth == 0:
                break
        elif name == "a" and not closing:
            links.append(attr(attrs, "href"))
    return links


def test_headlines_and_links_match_a_tokenizer(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in read_table(spark, sf001, "factcheck_pages").collect()}
    heads, links = {}, {}
    for r in claim_jobs.page_headlines(spark, sf001).collect():
        heads.setdefault(r["page_id"], {})[r["position"]] = r["headline"]
    for r in claim_jobs.page_links(spark, sf001).collect():
        links.setdefault(r["page_id"], {})[r["position"]] = r["link"]
    for pid, page in pages.items():
        want_h, want_l = headlines_by_regex(page), links_by_regex(page)
        assert [heads.get(pid, {})[k] for k in sorted(heads.get(pid, {}))] == want_h
        assert [links.get(pid, {})[k] for k in sorted(links.get(pid, {}))] == want_l


def words(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", "".join(c for c in text if c not in STRIPPED_MARKS).lower()))


def test_claims_are_top_five_pairs(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in read_table(spark, sf001, "factcheck_pages").collect()}
    want = set()
    for pid, page in pages.items():
        h, l = headlines_by_regex(page)[:5], links_by_regex(page)[:5]
        for k, (hh, ll) in enumerate(zip(h, l)):
            want.add((pid, k + 1, "".join(c for c in hh if c not in STRIPPED_MARKS), ll))
    got = {tuple(r) for r in claim_jobs.claims_from_pages(spark, sf001).select("page_id", "rank", "headline", "link").collect()}
    assert got == want
    leads = {(r["topic"], r["query"]) for r in claim_jobs.lead_claim(spark, sf001).collect()}
    assert leads == {(p, h) for p, k, h, _ in want if k == 1}


def ratings_by_regex(page):
    """(headline, rating) pairs, cut out of the page between one headline and the next."""
    page, _ = tokens_outside_scripts(page)
    heads = [m for m in re.finditer(r"<h2([^>]*)>(.*?)</h2>", page, re.S) if "article-link-title" in (attr(m.group(1), "class") or "").split()]
    for k, m in enumerate(heads):
        between = page[m.end() : heads[k + 1].start() if k + 1 < len(heads) else len(page)]
        spans = re.finditer(r"<span([^>]*)>(.*?)</span>", between, re.S)
        texts = [html.unescape(re.sub(r"<[^>]*>", "", s.group(2))).strip() for s in spans if "rating" in (attr(s.group(1), "class") or "").split()]
        yield html.unescape(re.sub(r"<[^>]*>", "", m.group(2))), texts[0] if texts else None
