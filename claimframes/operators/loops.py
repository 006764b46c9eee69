"""Loops of the 837, 835, 277 and 278 transaction sets, and the nested documents built from them.

A loop starts at its trigger segment (HL, CLM, LX, NM1, N1, ...), chosen by transaction
set, qualifier and the enclosing scope; every other segment belongs to the latest loop
opened before it in its transaction, since X12 places a loop's own segments ahead of
its child loops. Parents come from the scope positions (claim, line, subscriber) or,
for HL loops, from the HL tree.

Nested documents are written as JSON text in one pass, whatever their depth. Every segment
knows the way from the interchange down to its loop, so sorting by it puts each loop behind
its parent's own segments. Each segment's text then takes the brackets that close and open
between its neighbour before it and itself, and a file's texts are joined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import quoted, raw

c = F.col

# Envelope field names of the converted documents, in element order.
ISA_FIELDS = ["ISA_01_AuthorizationQualifier", "ISA_02_AuthorizationInformation", "ISA_03_SecurityQualifier",
              "ISA_04_SecurityInformation", "ISA_05_SenderQualifier", "ISA_06_SenderId", "ISA_07_ReceiverQualifier",
              "ISA_08_ReceiverId", "ISA_09_Date", "ISA_10_Time", "ISA_11_RepetitionSeparator", "ISA_12_Version",
              "ISA_13_InterchangeControlNumber", "ISA_14_AcknowledgmentRequested", "ISA_15_TestIndicator"]
GS_FIELDS = ["GS_01_FunctionalIdentifierCode", "GS_02_ApplicationSenderCode", "GS_03_ApplicationReceiverCode",
             "GS_04_Date", "GS_05_Time", "GS_06_GroupControlNumber", "GS_07_ResponsibleAgencyCode", "GS_08_Version"]
ST_FIELDS = ["ST_01_TransactionSetIdentifierCode", "ST_02_TransactionSetControlNumber",
             "ST_03_ImplementationConventionReference"]


def _q(code: str) -> Column:
    return raw(1) == F.lit(code)


def _pick(pairs, default: Column | str | None = None) -> Column:
    out = None
    for cond, value in pairs:
        value = F.lit(value) if isinstance(value, str) else value
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if default is not None:
        out = out.otherwise(F.lit(default) if isinstance(default, str) else default)
    return out


def _letter(n: Column) -> Column:
    """The letter of a level; levels past Z take letter and round: A1 to Z1, then A2 and so on."""
    letter = F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (n - 1) % 26 + 1, F.lit(1))
    return F.concat(letter, F.when(n > 26, F.floor((n - 1) / 26).cast("string")).otherwise(F.lit("")))


# Segments whose loops can hold other loops.
PARENTS = ("HL", "CLM", "LX", "SBR", "TRN", "CLP")
HL_277 = {"20": "A", "21": "B", "19": "C", "PT": "D"}


def _level_loop(code: Column, depth: Column) -> Column:
    """The loop that a level of this code and depth opens, by transaction set."""
    return _pick([
        (c("txn_set") == "837", _pick([(code == "20", "HL-2000A"), (code == "22", "HL-2000B"), (code == "23", "HL-2000C")], "HL-2000")),
        (c("txn_set") == "277", F.concat(F.lit("HL-2000"), F.coalesce(_pick([(code == k, v) for k, v in HL_277.items()]), F.lit("")))),
        (c("txn_set") == "278", F.concat(F.lit("HL-1000"), F.coalesce(_letter(depth), F.lit(""))))])


def _in_order(*more: Column):
    return Window.partitionBy("path").orderBy("seg_pos", *more).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_levels(labelled: DataFrame, hl: DataFrame, partitions: int | None) -> DataFrame:
    """The segments with the parents and depth of their level (HL).

    What is known of a level goes into the file just ahead of its HL and is carried down from there. With
    levels dealt out as the segments are, no segment moves, as it would for a join on positions.
    """
    above = hl.select("path", c("hl_pos").alias("parent_pos"), c("level_code").alias("parent_code"))
    known = hl.select("path", "hl_pos", "parent_pos", "depth", "path_pos").join(above, ["path", "parent_pos"], "left").select(
        "path", c("hl_pos").alias("seg_pos"), F.struct(c("hl_pos").alias("pos"), "parent_pos", "parent_code", "depth", "path_pos").alias("known"))
    known = known.repartition(partitions, "path") if partitions else known
    rows = labelled.unionByName(known, allowMissingColumns=True)
    rows = rows.withColumn("known", F.last("known", True).over(_in_order(c("known").isNull()))).where(c("seg_id").isNotNull())

    def of_level(name: str) -> Column:
        return F.when(c("known.pos") == c("hl_pos"), c("known")[name])

    return rows.select(*labelled.columns, of_level("parent_pos").alias("hl_parent"), of_level("parent_code").alias("hl_parent_code"),
                       of_level("depth").alias("hl_depth"), of_level("path_pos").alias("path_pos"))


def _with_triggers(labelled: DataFrame, hl: DataFrame, partitions: int | None) -> DataFrame:
    """The segments with the loop that each opens, if any, its parent and its way down from the transaction."""
    seg = c("seg_id")
    t = _with_levels(labelled, hl, partitions)
    n837, n835, n277, n278 = (c("txn_set") == x for x in ("837", "835", "277", "278"))
    in_claim, in_line = c("clm_pos").isNotNull(), c("lx_pos").isNotNull()
    after_sbr = in_claim & ~in_line & (c("last_sbr") > c("clm_pos"))
    level = c("hl_level")
    loop_id = _pick([
        ((seg == "HL") & c("txn_set").isin("837", "277", "278"), _level_loop(raw(3), c("hl_depth"))),
        (n837 & (seg == "CLM"), "CLM-2300"),
        (n837 & (seg == "LX") & in_claim, "LX-2400"),
        (n837 & (seg == "SBR") & in_claim & ~in_line, "SBR-2320"),
        (n837 & (seg == "LIN") & in_line, "LIN-2410"),
        (n837 & (seg == "SVD") & in_line, "SVD-2430"),
        (n837 & (seg == "LQ") & in_line, "LQ-2440"),
        (n837 & (seg == "NM1") & c("hl_pos").isNull(), _pick([(_q("41"), "NM1-1000A"), (_q("40"), "NM1-1000B")],
                                                             "NM1-1000")),
        (n837 & (seg == "NM1") & ~in_claim, _pick([
            ((level == "20") & _q("85"), "NM1-2010AA"), ((level == "20") & _q("87"), "NM1-2010AB"),
            ((level == "22") & _q("IL"), "NM1-2010BA"), ((level == "22") & _q("PR"), "NM1-2010BB"),
            ((level == "23") & _q("QC"), "NM1-2010CA")], "NM1-2010")),
        (n837 & (seg == "NM1") & after_sbr, _pick([(_q("IL"), "NM1-2330A"), (_q("PR"), "NM1-2330B")], "NM1-2330")),
        (n837 & (seg == "NM1") & in_claim & ~in_line, _pick([(_q("71"), "NM1-2310A"), (_q("82"), "NM1-2310D"),
                                                            (_q("77"), "NM1-2310E")], "NM1-2310")),
        (n837 & (seg == "NM1") & in_line, "NM1-2420"),
        (n835 & (seg == "N1"), _pick([(_q("PR"), "N1-1000A"), (_q("PE"), "N1-1000B")], "N1-1000")),
        (n835 & (seg == "LX"), "LX-2000"),
        (n835 & (seg == "CLP"), "CLP-2100"),
        (n835 & (seg == "SVC") & c("clp_pos").isNotNull(), "SVC-2110"),
        (n277 & (seg == "NM1") & c("hl_pos").isNotNull(), F.concat(F.lit("NM1-2100"), F.coalesce(
            _pick([(level == k, v) for k, v in HL_277.items()]), F.lit("")))),
        (n277 & (seg == "TRN") & c("hl_pos").isNotNull(), F.concat(F.lit("TRN-2200"), F.coalesce(
            _pick([(level == k, v) for k, v in HL_277.items()]), F.lit("")))),
        (n277 & (seg == "SVC") & (level == "PT"), "SVC-2220D"),
        # 278 names the NM1 loop under a level by that level's depth letter.
        (n278 & (seg == "NM1") & c("hl_pos").isNotNull(),
         F.concat(F.lit("NM1-1100"), F.coalesce(_letter(c("hl_depth")), F.lit("")))),
    ])
    parent = _pick([
        (seg == "HL", c("hl_parent")),
        (n837 & (seg == "CLM"), c("hl_pos")),
        (n837 & seg.isin("LX", "SBR"), c("clm_pos")),
        (n837 & seg.isin("LIN", "SVD", "LQ"), c("lx_pos")),
        (n837 & (seg == "NM1") & after_sbr, c("last_sbr")),
        (n837 & (seg == "NM1") & in_line, c("lx_pos")),
        (n837 & (seg == "NM1") & in_claim, c("clm_pos")),
        (seg == "NM1", c("hl_pos")),
        (n277 & (seg == "TRN"), c("hl_pos")),
        (n277 & (seg == "SVC"), F.when(c("last_trn") > c("hl_pos"), c("last_trn")).otherwise(c("hl_pos"))),
        (n835 & (seg == "CLP"), F.when(c("last_lx") > c("st_pos"), c("last_lx"))),
        (n835 & (seg == "SVC"), c("clp_pos")),
    ])
    # The loops between a level and the loop opened in it, outermost first.
    def inside(*positions: str) -> Column:
        return F.array(*[c(x) for x in positions])

    between = _pick([
        (n837 & seg.isin("LX", "SBR"), inside("clm_pos")),
        (n837 & seg.isin("LIN", "SVD", "LQ"), inside("clm_pos", "lx_pos")),
        (n837 & (seg == "NM1") & after_sbr, inside("clm_pos", "last_sbr")),
        (n837 & (seg == "NM1") & in_line, inside("clm_pos", "lx_pos")),
        (n837 & (seg == "NM1") & in_claim, inside("clm_pos")),
        (n277 & (seg == "SVC") & (c("last_trn") > c("hl_pos")), inside("last_trn")),
        (n835 & (seg == "CLP") & (c("last_lx") > c("st_pos")), inside("last_lx")),
        (n835 & (seg == "SVC"), F.when(c("last_lx") > c("st_pos"), inside("last_lx", "clp_pos")).otherwise(inside("clp_pos"))),
    ], F.array().cast("array<int>"))
    down = F.when(c("hl_pos").isNull(), F.array().cast("array<int>")).otherwise(F.coalesce("path_pos", F.array("hl_pos")))
    way = F.when(seg == "HL", down).otherwise(F.concat(down, between, F.array("seg_pos")))
    # Spark writes a step with a lambda as many short methods. As the one long method it would be otherwise, the JVM never compiles it.
    way = F.transform(way, lambda pos: pos.cast("int"))
    opened = F.when(c("st_pos").isNotNull() & loop_id.isNotNull(), F.struct(
        c("seg_pos").alias("pos"), loop_id.alias("id"), parent.cast("int").alias("parent"), way.alias("way")))
    return t.withColumn("opened", opened)


def assign_loops(labelled: DataFrame, hl: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every segment with its loop, loop instance (trigger position) and parent loop instance.

    Transaction-level segments (ST, BHT, SE, ...) get loop 'transaction' at the ST;
    envelope segments outside transactions get no loop. loop_path holds the loop's position
    after those of all loops around it, outermost first. ``partitions`` is the number by which the
    segments are partitioned by path, if they are; they then stay where they are.
    """
    s = _with_triggers(labelled, hl, partitions)
    # The latest loop that each kind of parent opened.
    latest = {tag: F.last(F.when(c("seg_id") == tag, F.struct("opened.pos", "opened.id")), True).over(_in_order()) for tag in PARENTS}
    s = s.select("*", F.last("opened", True).over(_in_order()).alias("_open"), *[x.alias(f"_{tag}") for tag, x in latest.items()])
    parent_id = F.coalesce(*[F.when(c(f"_{tag}.pos") == c("opened.parent"), c(f"_{tag}.id")) for tag in PARENTS])
    parent_id = F.when(c("seg_id") == "HL", F.when(c("hl_parent").isNotNull(), _level_loop(c("hl_parent_code"), c("hl_depth") - 1))).otherwise(parent_id)
    s = s.withColumn("_parent", F.last(F.when(c("opened").isNotNull(), F.struct(parent_id.alias("id"))), True).over(_in_order()))
    in_txn = c("st_pos").isNotNull()
    in_loop = in_txn & ~c("seg_id").isin("ST", "SE", "PLB") & F.coalesce(c("_open.pos") >= c("st_pos"), F.lit(False))
    return s.select("path", "seg_pos", "seg_id", "elements", "comp_sep", "txn_set", "isa_pos", "gs_pos", "st_pos",
                    F.when(in_loop, c("_open.id")).when(in_txn, F.lit("transaction")).alias("loop_id"),
                    F.when(in_loop, c("_open.pos")).otherwise(c("st_pos")).cast("int").alias("loop_pos"),
                    F.when(in_loop, c("_parent.id")).alias("parent_loop_id"), F.when(in_loop, c("_open.parent")).alias("parent_loop_pos"),
                    F.when(in_loop, c("_open.way")).alias("loop_path"))


def _quote(col: Column) -> Column:
    """A JSON string literal for a text column."""
    return F.regexp_extract(F.to_json(F.array(col)), r"(?s)^\[(.*)\]$", 1)


def _in_quotes(col: Column) -> Column:
    """A JSON string literal for a text without characters that JSON escapes."""
    return F.concat(F.lit('"'), col, F.lit('"'))


def segment_object(seg: str = "seg_id", elements: str = "elements", comp_sep: str = "comp_sep") -> Column:
    """A segment as a JSON object: non-empty elements named <SEG>_<nn>, composites as objects of components."""
    def number(n):
        return F.concat(F.when(n < 10, F.lit("0")).otherwise(F.lit("")), n.cast("string"))

    def written(quote):
        def element(e, i):
            name = F.concat(c(seg), F.lit("_"), number(i))
            comps = F.transform(F.split(e, quoted(comp_sep), -1), lambda p, j: F.when(p != "", F.concat(
                quote(F.concat(name, F.lit("_"), number(j + 1))), F.lit(":"), quote(p))))
            composite = F.concat(F.lit("{"), F.array_join(comps, ","), F.lit("}"))
            is_composite = (c(seg) != "ISA") & (F.instr(e, c(comp_sep)) > 0)
            return F.when((i > 0) & (e != ""), F.concat(quote(name), F.lit(":"), F.when(is_composite, composite).otherwise(quote(e))))
        return F.concat(F.lit("{"), F.array_join(F.transform(c(elements), element), ","), F.lit("}"))

    # Few segments hold a character to escape, and looking for one is far cheaper than escaping every element.
    escaped = F.array_join(c(elements), " ").rlike(r'["\\\x00-\x1f]')
    return F.when(escaped, written(_quote)).otherwise(written(_in_quotes))


def _envelope_start(names: list[str], held: str) -> Column:
    """The object of an envelope header, up to the start of the array that it holds."""
    members = [F.when(F.coalesce(F.get(c("elements"), i + 1), F.lit("")) != "",
                      F.concat(F.lit(f'"{n}":'), _quote(F.get(c("elements"), i + 1)))) for i, n in enumerate(names)]
    return F.concat(F.lit("{"), F.concat_ws(",", *members, F.lit(f'"{held}":[')))


def nest(loops: DataFrame) -> DataFrame:
    """One nested JSON document per file: {"interchanges": [...]} with groups, transactions and loops.

    ``loops`` is the output of :func:`assign_loops`. ISA16 and the trailers are not
    emitted; empty elements are left out but keep their numbers. A group outside any
    interchange and a transaction outside any group are left out with all they hold.
    """
    seg, file = c("seg_id"), Window.partitionBy("path")
    upto = file.orderBy("seg_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A header's own enclosing envelopes hold for all segments under it.
    rows = loops.withColumn("of_gs", F.last(F.when(seg == "GS", F.struct(c("isa_pos").alias("isa"))), True).over(upto))
    rows = rows.withColumn("of_st", F.last(F.when(seg == "ST", F.struct(c("of_gs.isa").alias("isa"), c("gs_pos").alias("gs"))), True).over(upto))
    txn = F.array("of_st.isa", "of_st.gs", "st_pos")
    opens = seg.isin("ISA", "GS", "ST") | (c("loop_pos") == c("seg_pos"))
    way = (F.when(seg == "ISA", F.array("seg_pos")).when(seg == "GS", F.array("isa_pos", "seg_pos")).when(seg == "ST", txn)
           .when((seg != "SE") & (c("loop_id") == "transaction"), F.concat(txn, F.array("seg_pos")))
           .when(seg != "SE", F.concat(txn, "loop_path", F.when(opens, F.array().cast("array<int>")).otherwise(F.array("seg_pos")))))
    rows = rows.withColumn("way", way).where(c("way").isNotNull() & ~F.exists("way", lambda x: x.isNull()))

    order = file.orderBy("way")
    rows = rows.select("path", "way", seg, "elements", "comp_sep", "loop_id", opens.alias("opens"),
                       (F.size("way") - F.when(opens, 0).otherwise(1)).alias("level"))
    rows = rows.select("*", F.row_number().over(order).alias("n"), F.lag("level", 1, 0).over(order).alias("level_before"),
                       F.lag("seg_id").over(order).isin("ISA", "GS", "ST").alias("after_header"))
    closed = c("level_before") - F.size("way") + 1
    comma = F.when((c("n") == 1) | (c("after_header") & (closed == 0)), F.lit("")).otherwise(F.lit(","))
    text = (F.when(seg == "ISA", _envelope_start(ISA_FIELDS, "functional_groups")).when(seg == "GS", _envelope_start(GS_FIELDS, "transactions"))
            .when(seg == "ST", _envelope_start(ST_FIELDS, "segments"))
            .when(c("opens"), F.concat(F.lit('{"'), c("loop_id"), F.lit('_loop":['), segment_object())).otherwise(segment_object()))
    # Every envelope and loop ends in the same two brackets.
    items = rows.select("path", F.struct("n", F.concat(F.repeat(F.lit("]}"), closed), comma, text).alias("text"), "level").alias("item"))
    joined = items.groupBy("path").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return joined.select("path", F.concat(
        F.lit('{"interchanges":['), F.array_join("items.text", ""), F.repeat(F.lit("]}"), F.element_at("items", -1)["level"]), F.lit("]}")).alias("document"))
