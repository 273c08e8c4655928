"""Element extraction from fetched HTML pages.

One ``mapInArrow`` pass runs the standard library's ``html.parser`` over each
page and returns, per extraction rule, the matched elements with their text,
``href`` and named sub-fields as an ``array<struct>`` column. Everything after
that (picking, trimming, parsing numbers, pivoting, exploding events) is done
with Spark expressions on those arrays.

Selectors are ``(tag, class)``. A class of one token matches by membership in
the element's class list; a class of several tokens, or one marked ``exact``,
must equal the class attribute. Script and style contents are raw text, so tags
inside scripts are never seen as elements. Unclosed tags are closed by the
nearest matching end tag or at the end of the page, so truncated pages still
yield the elements they contain.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"])


@dataclass(frozen=True)
class Selector:
    tag: str
    cls: str | None = None
    exact: bool = False

    def matches(self, tag: str, class_attr: str | None) -> bool:
        if tag != self.tag:
            return False
        if self.cls is None:
            return True
        if class_attr is None:
            return False
        if self.exact or " " in self.cls.strip():
            return class_attr == self.cls
        return self.cls in class_attr.split()


@dataclass(frozen=True)
class Extract:
    """A rule: every element matching ``item`` (inside ``within`` if given).

    ``fields`` maps a name to ``(selector, 'text' | 'href')``: the first
    matching descendant of the item gives the value.
    """

    name: str
    item: Selector
    within: Selector | None = None
    fields: tuple = field(default_factory=tuple)

    def field_names(self) -> list[str]:
        return [f[0] for f in self.fields]


def extract_schema(rules: list[Extract]) -> T.StructType:
    cols = []
    for r in rules:
        members = [T.StructField("text", T.StringType()), T.StructField("href", T.StringType())]
        members += [T.StructField(n, T.StringType()) for n in r.field_names()]
        cols.append(T.StructField(r.name, T.ArrayType(T.StructType(members))))
    return T.StructType(cols)


class _Open:
    __slots__ = ("tag", "cls", "records", "captures")

    def __init__(self, tag, cls):
        self.tag = tag
        self.cls = cls
        self.records = []   # records whose item is this element
        self.captures = []  # (record, key) text captures ending with this element


class _Extractor(HTMLParser):
    def __init__(self, rules: list[Extract]):
        super().__init__(convert_charrefs=True)
        self.rules = rules
        self.stack: list[_Open] = []
        self.out = {r.name: [] for r in rules}
        self.buffers: dict[int, list] = {}

    def _start(self, tag, attrs, void):
        attrs = dict(attrs)
        cls = attrs.get("class")
        el = _Open(tag, cls)
        # fields of records still open above this element
        for parent in self.stack:
            for rule, rec in parent.records:
                for fname, sel, kind in rule.fields:
                    if fname not in rec["_set"] and sel.matches(tag, cls):
                        rec["_set"].add(fname)
                        if kind == "href":
                            rec[fname] = attrs.get("href")
                        else:
                            el.captures.append((rec, fname))
        for rule in self.rules:
            if rule.item.matches(tag, cls) and (
                    rule.within is None or any(rule.within.matches(p.tag, p.cls) for p in self.stack)):
                rec = {"text": None, "href": attrs.get("href"), "_set": set()}
                for fname, _, _ in rule.fields:
                    rec[fname] = None
                self.out[rule.name].append(rec)
                el.records.append((rule, rec))
                el.captures.append((rec, "text"))
        if void:
            self._finish(el)
        else:
            self.stack.append(el)
            if el.captures:
                self.buffers[id(el)] = []

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._finish(self.stack.pop())
                return

    def handle_data(self, data):
        for el in self.stack:
            buf = self.buffers.get(id(el))
            if buf is not None:
                buf.append(data)

    def _finish(self, el):
        buf = self.buffers.pop(id(el), None)
        text = "".join(buf) if buf is not None else ""
        for rec, key in el.captures:
            rec[key] = text

    def result(self):
        self.close()
        while self.stack:
            self._finish(self.stack.pop())
        for recs in self.out.values():
            for rec in recs:
                rec.pop("_set", None)
        return self.out


def extract_elements(html: str | None, rules: list[Extract]) -> dict | None:
    """Run the extraction rules over one page (a small per-row helper)."""
    if html is None:
        return None
    parser = _Extractor(rules)
    parser.feed(html)
    return parser.result()


def parse_pages(df: DataFrame, rules: list[Extract], html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add one ``array<struct>`` column per rule, parsed from ``html_col``.

    Only the kept key columns and the HTML travel to Python; the result goes
    back to the JVM in Arrow batches and no shuffle is involved.
    """
    keep = keep or ["page_id"]
    rules = list(rules)
    in_schema = df.select(*keep).schema
    rule_schema = extract_schema(rules)
    out_schema = T.StructType(list(in_schema.fields) + list(rule_schema.fields))
    rule_types = {f.name: _to_arrow(f.dataType) for f in rule_schema.fields}

    def run(batches):
        for batch in batches:
            pages = batch.column(html_col).to_pylist()
            parsed = {r.name: [] for r in rules}
            for html in pages:
                res = extract_elements(html, rules)
                for r in rules:
                    parsed[r.name].append(None if res is None else res[r.name])
            arrays = [batch.column(k) for k in keep]
            fields = [batch.schema.field(k) for k in keep]
            for r in rules:
                arrays.append(pa.array(parsed[r.name], type=rule_types[r.name]))
                fields.append(pa.field(r.name, rule_types[r.name]))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return df.select(*keep, html_col).mapInArrow(run, out_schema)


def _to_arrow(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_to_arrow(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _to_arrow(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    raise TypeError(f"unsupported type {dt}")
