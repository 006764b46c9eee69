"""Small X12 documents made up for the tests (names, ids and amounts are invented).

Each is written with '*' between elements, ':' or '|' between components and '~' after
segments; ``render`` rewrites one with other separators and optional line breaks.
"""

from __future__ import annotations

from datetime import datetime

INSTITUTIONAL = [
    "ISA*00*          *00*          *ZZ*LARCHCLINIC    *ZZ*FERNPLAN       *240115*0930*^*00501*000000041*0*T*:",
    "GS*HC*LARCH*FERN*20240115*0930*41*X*005010X223A2",
    "ST*837*0041*005010X223A2",
    "BHT*0019*00*B41*20240115*0930*CH",
    "HL*1**20*1",
    "NM1*85*2*LARCH CLINIC*****XX*0000000007",
    "HL*2*1*22*0",
    "SBR*P*18*G7******CI",
    "NM1*IL*1*ALDER*KIM****MI*M007",
    "NM1*PR*2*FERN PLAN*****PI*P1",
    "CLM*C41*130.75***13:A:1",
    "SBR*S*01",
    "NM1*IL*1*ALDER*LEE****MI*M008",
    "NM1*PR*2*MOSS PLAN*****PI*P2",
    "LX*1",
    "SV2*0301*HC:P0001*130*UN*2",
    "DTP*472*D8*20240110",
    "LX*2",
    "SV2*0302*HC:P0002*.75*UN*1",
    "DTP*472*D8*20240230",
    "SE*19*0041",
    "GE*1*41",
    "IEA*1*000000041",
]

REMITTANCE = [
    "ISA*00*          *00*          *ZZ*FERNPLAN       *ZZ*LARCHCLINIC    *240201*1100*^*00501*000000042*0*T*|",
    "GS*HP*FERN*LARCH*20240201*1100*42*X*005010X221A1",
    "ST*835*0042",
    "BPR*I*91.25*C*CHK************20240201",
    "TRN*1*K42*1000000001",
    "N1*PR*FERN PLAN",
    "N1*PE*LARCH CLINIC*XX*0000000007",
    "LX*1",
    "CLP*C41*1*130.75*91.25*10*12*F41",
    "NM1*QC*1*ALDER*KIM****MI*M007",
    "SVC*HC|P0001*130*90.5**2",
    "CAS*CO*45*30**161*-.5",
    "CAS*PR*2*10",
    "SVC*HC|P0002*.75*.75**1",
    "SE*13*0042",
    "GE*1*42",
    "IEA*1*000000042",
]


def text(segments: list[str], terminator: str = "~", line_break: str = "") -> str:
    return "".join(s + terminator + line_break for s in segments)


def render(segments: list[str], element: str = "*", component: str = ":", terminator: str = "~",
           line_break: str = "", source_component: str = ":") -> str:
    """The document with other separators; the ISA keeps its fixed width."""
    out = []
    for seg in segments:
        if seg.startswith("ISA"):
            body = seg[:-1].replace("*", element) + component
        else:
            body = seg.replace(source_component, "\x00").replace("*", element).replace("\x00", component)
        out.append(body)
    return text(out, terminator, line_break)


def inbound_rows(docs: dict[str, str], folder: str = "837I", partner: str = "TP0001"):
    """Rows shaped like the landed-files table."""
    return [(path, folder, partner, payload, len(payload.encode()), datetime(2024, 2, 2, 8, 0))
            for path, payload in docs.items()]


INBOUND_SCHEMA = ("path string, folder string, partner_id string, payload string, size_bytes bigint, "
                  "modified_at timestamp_ntz")
