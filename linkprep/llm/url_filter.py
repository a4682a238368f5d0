"""Allow or block pages by address: hand-kept rules and a list of addresses.

A short list of rules decides first; the rule with the longest host and path
that fits wins.  Every other page is blocked if its canonical address is on
the list.  A blocked Bloom filter of the list settles most pages without a
shuffle: each address sets one bit in each of the eight words of one block.
Only pages whose bits are all set go on to an exact join with the list, which
removes the false positives.

The filter is broadcast.  It never has more than ``MOST_BLOCKS`` blocks, about
40 MB; a longer list makes it let more pages pass to the join and changes no
result.

An address that is null or has no ``://`` has an empty host and path; it fits
no rule, is never on the list and is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.session import materialize

WORDS = 8
ADDRESSES_PER_BLOCK = 24
MOST_BLOCKS = 1 << 19
#: Shares of a page's text from which on it is junk.
MOST_MARKS, MOST_REPEATED = 0.2, 0.2
#: Query parameters that say where a visitor came from, not what the page shows.
VISIT_PARAMETERS = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page; null if there is no host.

    Drops scheme, ``www.``, default port, closing slash, fragment and visit
    parameters, and sorts the other parameters.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^#?]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda part: (part != "") & ~part.rlike(VISIT_PARAMETERS)))
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host != "", F.concat_ws("?", page, F.when(F.size(kept) > 0, F.concat_ws("&", kept))))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, like ``example.com/en/``) that fits."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _bits(address: Column) -> list[Column]:
    """The bit that an address has in each word of its block."""
    hashed = F.xxhash64(address, F.lit("bits"))
    places = [F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_blocks(addresses: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column ``address``: a row of words for each used block."""
    block = F.pmod(F.xxhash64("address"), F.lit(blocks)).alias("block")
    bits = addresses.select(block, *[bit.alias(f"w{i}") for i, bit in enumerate(_bits(F.col("address")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A verdict for every page; ``listed`` has the addresses to block as ``url``."""
    addresses = materialize(pick(listed, url="url").select(canonical(F.col("url")).alias("address")).dropna().distinct(), "listed-urls")
    blocks = min(MOST_BLOCKS, addresses.count() // ADDRESSES_PER_BLOCK + 1)
    url = F.col("url")
    rows = pick(pages, page_id="page_id", url="url").select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("address"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("block", F.pmod(F.xxhash64("address"), F.lit(blocks)))
    tested = rows.join(F.broadcast(bloom_blocks(addresses, blocks)), "block", "left")
    all_set = F.col("address").isNotNull() & F.col("rule").isNull()
    for i, bit in enumerate(_bits(F.col("address"))):
        all_set &= F.coalesce(F.col(f"w{i}").bitwiseAND(bit) != 0, F.lit(False))
    settled = tested.filter(~all_set).withColumn("listed", F.lit(False))
    possible = tested.filter(all_set).join(addresses.withColumn("listed", F.lit(True)), "address", "left")
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")
    return settled.unionByName(possible, allowMissingColumns=True).select("page_id", "host", "path", "rule", verdict)


def visible_text(html: Column) -> Column:
    """What a page shows: no scripts, styles, comments, tags and character references."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>", " ")
    return F.regexp_replace(shown, r"&#?\w{1,31};", "")


def junk_pages(pages: DataFrame) -> DataFrame:
    """Pages without content or full of junk; their addresses are worth no other visit.

    Junk is a text of which more than ``MOST_MARKS`` are marks, not letters or
    digits, or more than ``MOST_REPEATED`` are words that follow themselves.
    """
    rows = pick(pages, url="url", html="html").select("url", F.coalesce("html", F.lit("")).alias("html"))
    text = rows.select("url", (F.trim("html") == "").alias("blank"), visible_text(F.col("html")).alias("text"))
    size = F.length(F.regexp_replace("text", r"[\s\p{Z}]+", ""))
    marks = F.length(F.regexp_replace("text", r"[\s\p{Z}\p{L}\p{M}\p{N}]+", ""))
    repeated = F.length("text") - F.length(F.regexp_replace("text", r"(?U)\b(\w+)\s+(?=\1\b)", ""))
    return text.filter(F.col("blank") | (marks > MOST_MARKS * size) | (repeated > MOST_REPEATED * F.length("text"))).select("url")
