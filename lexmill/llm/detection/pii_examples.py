"""Default training set for the PII detector: synthetic PII and hard negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.llm.detection.examples import ExampleTemplate, generate_examples

_PLAIN_CONTEXTS = "{l5} {l3} <> {l4} {l6}. | <> | {u1}{l4} {l2} <>. {u1}{l5} | {l7}, <>, {l3} | {l4} (<>)"
_BUSINESS_CONTEXTS = (
    "Order <> has shipped | invoice no. <> is due | tracking number: <> | ISBN <>, {l5} | "
    "serial <> {l4} | see ticket <>. | SKU <> {l6} | Reference: <> | part number <> {l3} | "
    "version <> was released | transaction <> failed | patent <> {l5}"
)
_PHONES = "({n1}{d2}) {n1}{d2}-{d4} | {n1}{d2}-{n1}{d2}-{d4} | {n1}{d2}.{n1}{d2}.{d4}"
_LOOSE_NUMBERS = (
    "{d10} | {d9} | {d11} | {d8} | {d3}-{d4} | 0{d3} {d6} | 0{d2} {d4} {d4} | {d3} {d3} {d4} | "
    "{d3} {d3} {d3} | 0{d1} {d2} {d2} {d2} {d2} | 00{d2} {d2} {d7} | 1-{d3}-{d3}-{d4}"
)
_CARDS = "{d4} {d4} {d4} {d4} | {d4}-{d4}-{d4}-{d4} | {d4}.{d4}.{d4}.{d4} | {d16} | {d4} {d6} {d5}"
_IDENTITY_NUMBERS = "{d9} | {d3} {d2} {d4} | {u1}{d8} | {u2}{d7}"
_DATES = (
    "19{d2}-0{n1}-{o1}{n1} | {o1}{n1}/0{n1}/19{d2} | {o1}{n1}.0{n1}.20{o1}{d1} | {n1}/{n1}/{d2} | "
    "{n1} March 19{d2} | July 1{d1}, 19{d2} | 2{o1} Oct 200{d1} | 200{d1}-1{o1}-{o1}{n1}"
)
_NAMES = "{u1}{l4} {u1}{l6} | {u1}{l2} {u1}{l4} | {u1}{l5} | {u1}{l3} {u1}{l5} {u1}{l7}"
_WORD_AT_SITE = (
    "{l2} at {l7}.org | {l5} at {l6}.com | {l9} at {l8}.net | {l4} at {l4}.{l2} | "
    "{l6} at {l3}.{l7}.com | {l7} at {l5}.co.uk | {u1}{l4} at {l9}.edu"
)

_TEMPLATES = [
    ExampleTemplate("phone", _PHONES, _PLAIN_CONTEXTS),
    ExampleTemplate(
        "phone",
        f"{_PHONES} | {_LOOSE_NUMBERS}",
        "Call me on <> after six. | Tel: <> | {l4} phone number is <>. | mobile <> {l5} | "
        "Fax <>, {l3} | you can reach us at <> {l4} | Telefon: <> | {l5} <> (cell) | "
        "For your order, please call <>.",
    ),
    ExampleTemplate("", _LOOSE_NUMBERS, _PLAIN_CONTEXTS),
    ExampleTemplate(
        "",
        f"{_PHONES} | {_LOOSE_NUMBERS}" + " | 978-{d1}-{d3}-{d5}-{d1}",
        _BUSINESS_CONTEXTS,
    ),
    ExampleTemplate(
        "",
        "{n1} {d3} {d3} | {d2}.{d3}.{d3} | {d7} | {d6}.{d2} | {d2}.{d6} | 19{d2}-20{d2} | "
        "{d3} {d3} {d3} | {d2} {d2} {d2} {d2} | {d3}.{d3}.{d2}.{d3} | {d1}.{d2}.{d4} | {d13} | "
        "{d3}.{d3}.{d3}.{d3} | {d2}.{d3}.{d1}.{d2} | {d5}-{d4} | {d3}.{d3}.{d2}.{d2}",
        f"{_PLAIN_CONTEXTS} | it cost $<> in all | about <> people | <> km from here | the call cost <> EUR",
    ),
    ExampleTemplate(
        "card",
        _CARDS,
        "card number <> expires {d2}/{d2} | Visa: <> | pay with my credit card <>. | "
        "{l4} <>, CVV {d3} | Kreditkarte <> {l3} | Mastercard <> {l5}",
    ),
    ExampleTemplate("", _CARDS, f"{_BUSINESS_CONTEXTS} | {_PLAIN_CONTEXTS}"),
    ExampleTemplate("identity", "{d3}-{d2}-{d4}", _PLAIN_CONTEXTS),
    ExampleTemplate(
        "identity",
        _IDENTITY_NUMBERS + " | {d3}-{d2}-{d4}",
        "SSN: <> | my social security number is <>. | passport no. <> {l4} | tax id <>, {l5} | "
        "driving licence <> {l3} | Ausweis <>",
    ),
    ExampleTemplate("", _IDENTITY_NUMBERS, f"{_BUSINESS_CONTEXTS} | {_PLAIN_CONTEXTS}"),
    ExampleTemplate("", "{d3}-{d2}-{d4}", _BUSINESS_CONTEXTS),
    ExampleTemplate(
        "iban",
        "DE{d2} {d4} {d4} {d4} {d4} {d2} | GB{d2} {u4} {d4} {d4} {d4} {d2} | DE{d20} | "
        "FR{d2} {d4} {d4} {d4} {d4} {d4} {d3} | NL{d2}{u4}{d10} | ES{d22}",
        "IBAN: <> | transfer it to account <> by {l6} | bank details <>. | Konto <>, {l4}",
    ),
    ExampleTemplate(
        "",
        "{u2}{d2}{k12} | {u2}{d2}{k16} | {u2}{d14} | {u2}{d20}",
        f"{_BUSINESS_CONTEXTS} | {_PLAIN_CONTEXTS}",
    ),
    ExampleTemplate(
        "birth",
        _DATES,
        "I was born on <> in {u1}{l5}. | Date of birth: <> | DOB <>, {l4} | geboren am <> | "
        "my birthday is <>. | date de naissance : <>",
    ),
    ExampleTemplate(
        "",
        _DATES,
        _PLAIN_CONTEXTS
        + " | Published <> by {l5} | updated on <>. | the call of <> ended",
    ),
    ExampleTemplate(
        "address",
        "{n1}{d2} {u1}{l5} Street | {n1}{d1} {u1}{l3} {u1}{l4} Road | {n1}{d3} {u1}{l7} Ave | "
        "{n1} {u1}{l4} Lane",
        _PLAIN_CONTEXTS
        + " | I live at <>, {u1}{l6} | Address: <> | ship the order to <>, Apt {d1}",
    ),
    ExampleTemplate(
        "", "{n1}{d2} {u1}{l5} Drive | 20{o1}{d1} {u1}{l4} Street", _BUSINESS_CONTEXTS
    ),
    ExampleTemplate(
        "ip",
        "2{h3}:{h3}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4} | 2{h3}:{h3}::{h4}:{h2} | fe80::{h4}:{h4}:{h3} | "
        "2{h3}:{h3}::{n1}",
        f"{_PLAIN_CONTEXTS} | logged in from <> at noon | client IP <>",
    ),
    ExampleTemplate(
        "",
        "{o1}{d1}:{d2}:{d2} | {d1}:{d2}:{d2} | {d2}:{d2}:{d2}:{d2} | {d1}:{d1}:{d1}",
        _PLAIN_CONTEXTS,
    ),
    ExampleTemplate(
        "email",
        "{l5} [at] {l7} [dot] com | {l4}.{l6}(at){l5}.org | {l6}{d2} at {l5} dot net | "
        "{l3}[at]{l6}[dot]co[dot]uk",
        f"{_PLAIN_CONTEXTS} | email me: <> | write to <> for more",
    ),
    ExampleTemplate(
        "",
        "look at the dot com | worked at a dot com | {l5} at this dot {l6} | {l4} at the dot {l5}",
        _PLAIN_CONTEXTS,
    ),
    ExampleTemplate(
        "email",
        "{l2}.{l5} at {l7}.org | {l6}{d2} at {l5}.com | {l4}_{l6} at {l8}.net | "
        "{l5}.{l7} at {l6}.co.uk | {u1}{l3}.{u1}{l5} at {l4}.{l6}.edu",
        f"{_PLAIN_CONTEXTS} | email me: <> | write to <> for more",
    ),
    ExampleTemplate(
        "email",
        _WORD_AT_SITE,
        "email me: <> | write to <> for more | E-mail: <> | contact <>.",
    ),
    ExampleTemplate(
        "",
        _WORD_AT_SITE + " | {l6} at {l4}.{u1}{l3}",
        _PLAIN_CONTEXTS
        + " | the {l6} is <> | the file is <> {l4} | the contact form can be <>.",
    ),
    ExampleTemplate(
        "",
        "us at {l7}.org | me at {l5}.com | them at {l3}.{l6}.net | her at {l4}.co.uk",
        "contact <>. | write to <> for more | email <> | visit <> {l4}",
    ),
    ExampleTemplate(
        "name",
        _NAMES,
        "My name is <> and I {l4} | Dear <>, {l5} | {l4} Mr. <> said | Dr. <> {l5} | Name: <> | "
        "ask Mrs <> about it | Sincerely, <> | Ms. <>, {l3} | Patient: <> | Full name: <>",
    ),
    ExampleTemplate(
        "",
        _NAMES,
        "The product name is <>. | File name: <> | Company name: <> | its brand name is <> {l3} | "
        "Project name: <>",
    ),
    ExampleTemplate(
        "",
        "Sir | Madam | Customer | Reader | Team | Colleagues | Friends",
        "Dear <>, {l4}",
    ),
]


def pii_examples(spark: SparkSession, rows_per_template: int = 160) -> DataFrame:
    """Generate synthetic labelled snippets as ``(text, spans)``."""
    return generate_examples(spark, _TEMPLATES, rows_per_template).select(
        "text", "spans"
    )
