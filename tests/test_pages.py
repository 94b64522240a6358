"""Tests for parsing portal pages. The inline pages are synthetic, and most are deliberately malformed."""

import html
from html.parser import HTMLParser

from pyspark.sql import functions as F

from holdercheck.functions.markup import html_to_text
from holdercheck.operators.lookup import parse_page_answers, classify_page
from holdercheck.queries.snapshot import read
from tests.support import evaluate, make_result_page, rows, texts

TABLE_START_TAG = "<table id=resultadoTable>"
CELLS_HTML = "<td>1<td>2<td>77<td>Ativo"
DECOY_TABLE = "<table id='resultadoTable'><tr><td><td><td>1</table>"


def test_extracts_result_cells(spark):
    found, not_found = ("77", "Ativo"), (None, None)
    expected = {
        f"{TABLE_START_TAG}<tr>{CELLS_HTML}": found,
        f"<TABLE class='a>b' ID = 'resultadoTable'><TR>{CELLS_HTML}</TR></TABLE>": found,
        f"{TABLE_START_TAG}<thead><tr><td>a<td>b<td>c</thead><tfoot><tr><td>a<td>b<td>c<tbody><tr>{CELLS_HTML}<tr>{CELLS_HTML}9": found,
        f"<!-- {DECOY_TABLE} --><script>'{DECOY_TABLE}'</script><input value=\"{DECOY_TABLE}\">{TABLE_START_TAG}<tr>{CELLS_HTML}": found,
        f"<table data-id=resultadoTable><tr><td><td><td>1</table>{TABLE_START_TAG}<tr>{CELLS_HTML}</table>{DECOY_TABLE}": found,
        f"{TABLE_START_TAG}<tr><th>x<td><table><tr><td>a<td><table></table></table><td>2<td>77<td>Ativo": found,
        f"{TABLE_START_TAG}<tr><td>{'<table><tr><td>a<td>b<td>c' * 50}{'</table>' * 50}<td>2<td>77<td>Ativo": found,
        f"{TABLE_START_TAG}<tr><td>1<td>2<td>{'<table><tr><td>' * 50}7<td>7{'</TABLE>' * 50}<td>Ativo": found,
        f"<textarea>{DECOY_TABLE}</textarea>{TABLE_START_TAG}<tr><td><textarea></table></textarea><td>2<td>&nbsp77<td>Ativo": found,
        f"{TABLE_START_TAG}<tr><td>1<td>2<td><b>7</b><!-- <td> -->7<td>Ativo": found,
        f"<input value='{'x' * 300_000}'>{'<br>' * 50_000}{TABLE_START_TAG}<tr>{CELLS_HTML}": found,
        f"{TABLE_START_TAG}<tr><td><td><td> a <  b&amp;\n&lt;c&gt;": (
            "a < b& <c>",
            None,
        ),
        f"{TABLE_START_TAG}<tr><td>Nothing to show<tr>{CELLS_HTML}": not_found,
        f"{TABLE_START_TAG}<tbody></tbody></table><table><tr>{CELLS_HTML}": not_found,
        f"<table id='resultadoTable_wrapper'><tr>{CELLS_HTML}": not_found,
        f"<table id='RESULTADOTABLE'><tr>{CELLS_HTML}": not_found,
        f"<div id='resultadoTable'><table><tr>{CELLS_HTML}": not_found,
        "": not_found,
        None: not_found,
    }
    pages_df = texts(spark, list(expected)).withColumnRenamed("text", "html")
    cells = rows(parse_page_answers(pages_df), "place", "partner_cell", "state_cell")
    assert [row[1:] for row in cells] == list(expected.values())


def test_parses_cells_into_answers(spark):
    expected = {
        make_result_page("007", "Inativo"): ("007", "S", ""),
        make_result_page("&nbsp;", "Contrato INATIVO"): ("", "N", "Instalação inativa"),
        make_result_page("7001-X", "Inativo"): ("", "N", "7001-X"),
        make_result_page("", ""): ("", "N", ""),
        f"{TABLE_START_TAG}<tr><td><td><td>": ("", "N", ""),
        "<p>": (None, None, None),
    }
    pages_df = texts(spark, list(expected)).withColumnRenamed("text", "html")
    answers = rows(parse_page_answers(pages_df), "place", "partner_no", "flag", "error")
    assert [row[1:] for row in answers] == list(expected.values())


def test_entity_decoding_matches_html_unescape(spark):
    fragments = [
        "&atilde;&Ccedil;&apos;",
        "&#227;&#xE3;&#X1F600;",
        "&#150;&#0;",
        "&amp;lt;",
        "a & b &unknown; &#;",
        "&amp x",
        "&ltb&gt &notit; &copy2025 &notin;",
    ]
    assert evaluate(spark, html_to_text(F.col("text")), fragments) == [
        html.unescape(fragment) for fragment in fragments
    ]


def test_invalid_numeric_character_references_are_unchanged(spark):
    fragments = ["&#99999999999;", "&#xD800;", "&#xFFFFFFFFFFFFFFFFFF;"]
    assert evaluate(spark, html_to_text(F.col("text")), fragments) == fragments


def test_classifies_page_states(spark):
    expected = {
        None: "missing",
        "<input type=text id='txtLoginUser'>custom error module": "logged out",
        "<a href='#txtLoginUser' title=\" id='txtLoginUser'\" data-id=txtLoginUser>id=\"txtLoginUser\"</a>": "fine",
        "<input id='txtloginuser'><!-- <input id='txtLoginUser'> -->": "fine",
        "<!-- Custom ERROR module --><h4 class=modal-title>Acesso negado": "server error",
        "<h4 class='big modal-title red'><b>Acesso</b>\n NEGADO</h4>": "access denied",
        '<div class="modal-title"><div>!</div>acesso&nbsp;negado</div>': "access denied",
        f"<div class=modal-title>{'<div>' * 50}!{'</DIV>' * 50}Acesso negado</div>": "access denied",
        f"<div class=modal-title>{'<div>' * 50}!{'</div>' * 51}Acesso negado": "fine",
        "<textarea><input id='txtLoginUser'><h4 class=modal-title>Acesso negado</h4></textarea>": "fine",
        '<h4 class="modal-title">Dica</h4><h4 class="modal-title">Acesso negado</h4>': "fine",
        '<h4 class="modal-title-small">Acesso negado</h4>': "fine",
        "": "fine",
    }
    assert (
        dict(
            zip(expected, evaluate(spark, classify_page(F.col("text")), list(expected)))
        )
        == expected
    )


class ReferencePageParser(HTMLParser):
    """Collect every element of a page with its attributes, ancestors and text, using the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.elements.append(
            dict(
                attributes,
                tag=tag,
                text="",
                place=len(self.elements),
                within=list(self.open),
            )
        )
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(len(self.elements) - 1)

    def handle_endtag(self, tag):
        depths = [
            depth
            for depth, index in enumerate(self.open)
            if self.elements[index]["tag"] == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, text):
        for index in self.open:
            self.elements[index]["text"] += text

    def result_cells(self):
        matches = [
            e
            for e in self.elements
            if (e["tag"], e.get("id")) == ("table", "resultadoTable")
        ]
        for tag in ("tbody", "tr", "td"):
            matches = [
                e
                for e in self.elements
                if matches and e["tag"] == tag and matches[0]["place"] in e["within"]
            ]
        return [*(" ".join(cell["text"].split()) for cell in matches[2:4]), None, None][
            :2
        ]

    def state(self, page):
        titles = [
            e["text"].lower()
            for e in self.elements
            if "modal-title" in e.get("class", "").split()
        ]
        if any(e.get("id") == "txtLoginUser" for e in self.elements):
            return "logged out"
        if "custom error module" in page.lower():
            return "server error"
        return "access denied" if titles and "acesso negado" in titles[0] else "fine"


def test_sample_page_parsing_matches_reference_parser(spark, data_dir):
    pages_df = read(spark, str(data_dir / "sf0.1"), "lookup_pages").filter(
        "html IS NOT NULL"
    )
    parsed_df = parse_page_answers(
        pages_df.withColumns(
            {"page": F.col("html"), "state": classify_page(F.col("html"))}
        )
    )
    for page, state, *cells in parsed_df.select(
        "page", "state", "partner_cell", "state_cell"
    ).collect():
        reference = ReferencePageParser(page)
        assert (state, cells) == (reference.state(page), reference.result_cells()), page
