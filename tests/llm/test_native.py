"""URL verdicts and licence notices."""

import random
import re

from vitalspark.llm.license_scan import TEMPLATES, document_licenses, find_licenses
from vitalspark.llm.url_filter import RULES, judge_urls, path_templates


def parsed(url):
    """Host and path by plain string handling."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def test_url_rules(spark):
    urls = [None, "", "no scheme/a", "http://", "HTTP://WWW.Example.ORG/es/1?x://y", "http://example.org", "http://example.org/en/12#a", "http://xorg/",
            "http://a.com/de/1", "http://com/fr/", "http://É.com/de?/de/", "a://b.net\n/x\ny", "http://a.org?/es/", "http://notexample.org/es/1", "x://y://z"]
    docs = spark.createDataFrame([(i, u, "old", None) for i, u in enumerate(urls)], "page_id int, url string, host string, says string")
    for row in judge_urls(docs.drop("says")).collect():
        host, path = parsed(row.url)
        fits = [(s + p, v) for s, p, v in RULES if (host == s or host.endswith("." + s)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
    assert judge_urls(docs.limit(0)).count() == 0


def test_url_columns_of_any_name(spark):
    pages = spark.createDataFrame([("https://a.com/de/x", 1, "s", "p"), (None, 2, "t", None)], "url string, share int, says string, shape string")
    found = judge_urls(pages)
    assert found.columns == ["url", "share", "says", "shape", "host", "path", "rule", "template", "verdict"]
    assert sorted((r.share, r.says, r["shape"], r.rule) for r in found.collect()) == [(1, "s", "p", "com/de/"), (2, "t", None, None)]


def test_url_templates(spark):
    rules = (("a.net", "/spam/x", "block"), ("a.net", "/news/x", "allow"))
    urls = [f"http://a.net/{kind}/{mark}{i}" for kind in ("spam", "news") for mark in "xy" for i in range(60)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {(r.template, r.verdict) for r in found} == {("/spam/*", "block"), ("/news/*", "allow")}


def test_branches_without_labels_stay_apart(spark):
    urls = [f"http://a.com/{part}/{i}" for part, n in (("de", 100), ("fr", 5), ("en", 60), ("es", 3), ("7", 30)) for i in range(n)]
    urls += [f"http://b.com/fr/{i}" for i in range(200)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"de"}
    labelled = {r.template for r in found if r.rule}
    assert not labelled & {r.template for r in found if not r.rule}


def test_host_without_rules_gets_both_verdicts(spark):
    urls = [f"http://{host}/{part}/x/y/z/{i}" for host in ("a.com", "b.com", "new.net") for part in ("de", "fr", "en") for i in range(30)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).where("host = 'new.net'").collect()
    assert {(r.path.split("/")[1], r.template[:4], r.verdict) for r in found} == {("de", "*/de", "block"), ("fr", "*/fr", "allow"), ("en", "*/en", "allow")}


def plain_templates(paths, least_pages=20, deviation=3.0):
    """Template of each shape of one host: a recursive tree over {shape: (n, labelled, blocked)}."""
    found = {}

    def total(shapes):
        return [sum(paths[s][i] for s in shapes) for i in range(3)]

    def descend(shapes, level, name):
        n, labelled, blocked = total(shapes)
        divided = labelled and (labelled < n or 0 < blocked < labelled)
        steps, children = {}, {}
        for shape in shapes:
            if len(shape) <= level:
                found[shape] = name
            elif divided:
                steps.setdefault(shape[level], []).append(shape)
            else:
                found[shape] = name + "/*"
        for step, below in steps.items():
            pages, known, bad = total(below)
            share = blocked / labelled
            apart = (bad - known * share) ** 2 > deviation ** 2 * known * max(share * (1 - share), 0.01)
            own = (step if step != "*" else "?") if not known else step if pages >= least_pages and apart else "*"
            children.setdefault(own, []).extend(below)
        for own, below in children.items():
            descend(below, level + 1, f"{name}/{own}")

    descend(list(paths), 0, "")
    return found


def test_templates_equal_a_plain_tree(spark):
    draw = random.Random(5)
    hosts = {}
    for host in "abcd":
        for _ in range(150):
            shape = tuple(draw.choice("uvw*") for _ in range(draw.randrange(8)))
            n = draw.randrange(1, 40)
            labelled = draw.choice((0, n, n // 2))
            blocked = draw.choice((0, labelled, labelled // 3)) if shape[:1] != ("u",) else labelled
            hosts.setdefault(host, {})[shape] = (n, labelled, blocked)
    rows = [(host, list(shape), *counts) for host, paths in hosts.items() for shape, counts in paths.items()]
    tree = path_templates(spark.createDataFrame(rows, "host string, shape array<string>, n long, labelled long, blocked long")).collect()
    assert len(tree) == len(rows)
    expected = {host: plain_templates(paths) for host, paths in hosts.items()}
    assert all(r.template == expected[r.host][tuple(r["shape"])] for r in tree)


def test_licenses(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {(r.doc_id, r.line): r.family for r in document_licenses(spark, folder).where("confirmed").collect()}
    names = {"GNU General": "GPL", "CC BY-NC": "CC-BY-NC", "MIT License": "MIT", "Apache License": "Apache-2.0"}
    expected = {(r.doc_id, i): family for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
                for i, line in enumerate(r.text.split("\n")) for words, family in names.items() if words in line}
    assert expected and found == expected


def test_license_wordings(spark):
    # Sentences made up for the test.
    texts = {"You need a fishing license here.": None, "The program is licensed under the GNU General Public License.": "GPL",
             "Released under MIT License, thanks.": "MIT", "Licensed under Apache License 2.0": "Apache-2.0"}
    rows = [(None, None), (1, ""), (1, "\n\n"), *((i, f"x\n{t}\ny") for i, t in enumerate(texts))]
    found = {r.doc_id: r.family for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).where("confirmed").collect()}
    assert found == {i: f for i, f in enumerate(texts.values()) if f}
    every = [(i, t, f) for i, (f, t) in enumerate((f, t) for f, ts in TEMPLATES.items() for t in ts if f != "none")]
    found = find_licenses(spark.createDataFrame(every, "doc_id int, text string, family string")).collect()
    assert {r.doc_id: r.family for r in found} == {i: f for i, _, f in every}


def test_license_names_and_wrapped_lines(spark):
    # Notices made up for the test.
    texts = {"Distributed under the GPL v3": "GPL", "Released under Apache-2.0": "Apache-2.0", "CC BY-SA 4.0": "CC-BY-SA", "Released under MIT": "MIT",
             "Use of this source code is governed by a BSD-style\nlicense that can be found in the file.": "BSD",
             "This work is licensed under a Creative\nCommons Attribution 4.0 International License.": "CC-BY",
             "Er kam mit dem Zug.": None, "A day in the hills.": None}
    rows = [(i, f"Some words.\n{t}\n\nOther words.") for i, t in enumerate(texts)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.family) for r in found if r.confirmed} == {(i, f) for i, f in enumerate(texts.values()) if f}
    assert {r.doc_id for r in found} == {i for i, f in enumerate(texts.values()) if f}
