"""A small synthetic snapshot covering the edge cases that the table schemas allow.

Values have low cardinality, which produces duplicate keys and tied timestamps. Positions have gaps, orphaned
foreign keys fall both between and above the existing ids, and some timestamps fall in a daylight-saving gap.
"""

import random
from datetime import date, datetime, timedelta
from tests.support import NOW, make_result_page, tax_id, make_unit

BIG_ID = 2**53 + 1
TAX_IDS = [tax_id(n) for n in range(14)]
UNITS = [*(make_unit(n) for n in range(1, 8)), "123456789012"]
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 45),
    datetime(2025, 3, 31, 12),
    datetime(2025, 6, 2),
    NOW - timedelta(hours=2, seconds=1),
    NOW - timedelta(hours=2),
    NOW - timedelta(seconds=1),
    NOW,
]
TEXTS = [
    None,
    "",
    " \t\xa0",
    " Rua Um\xa0",
    "São Paulo",
    "r.s.",
    "x",
    "\N{GRINNING FACE}" * 300,
    "a" * 19 + " b",
]
FILENAMES = [
    "a.csv",
    "B.csv",
    "b c+d%20.csv",
    "_x[1]*.csv",
    "ação:1.csv",
    "old/e.csv",
    "f.CSV",
    "g.csv.tmp",
    "h.csv",
    "i.csv",
]
HEADERS = [
    "Nome;CPF/CNPJ;Unidade (consumidora);End Logradouro;CEP;DDD1;Telefone 1",
    '\N{ZERO WIDTH NO-BREAK SPACE}"Unidade (consumidora)";\xa0CPF/CNPJ ;CPF/CNPJ;DDD2;Telefone 7;Estado;"a;b"',
    "CPF/CNPJ;Unidade (consumidora);Nome;Cidade",
]
CSV_CELLS = [
    "",
    "NA",
    '"N/A"',
    "NULL",
    " NA",
    "3",
    "04.0",
    "1.2-3",
    "abc",
    '"x;""y"""',
    'a"b',
    "11987654321",
    "9" * 60,
]
ERROR_MESSAGES = [
    None,
    "",
    "NÃO PERTENCEM AO ATUAL TITULAR",
    "instalação inativa",
    ' a;"b"\nc\r\nd\re\\ ',
    "#",
]
PAGES = [
    None,
    make_result_page("700123"),
    make_result_page("&nbsp;", "INATIVO"),
    make_result_page("<b>n&atilde;o</b>  pertencem ao atual titular"),
    "<input id='txtLoginUser'>",
    "<p>Custom Error Module",
    '<h4 class="big modal-title">ACESSO NEGADO</h4>',
]
