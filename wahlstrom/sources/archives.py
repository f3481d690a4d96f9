"""ZIP archives held as binary rows, decoded on the executors.

Spark has no ZIP reader, so decoding is the one place where Python runs per
archive: ``mapInPandas`` hands each task a batch of archive rows and the task
streams out member listings or numbered text lines in Arrow batches. Each
archive is handled by one task; the lines it yields are ordinary rows that
later stages shuffle like any other. The functions passed to ``mapInPandas``
are self-contained so executors need nothing but the standard library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

# Archive members that hold precinct results, one per vote type.
RESULT_MEMBERS = (
    "ltw.stimmbezirke.erststimmen.csv",
    "ltw.stimmbezirke.zweitstimmen.csv",
    "ltw.stimmbezirke.gesamtstimmen.csv",
)

_BATCH_ROWS = 8192


def _keep_fields(df: DataFrame, keep: Sequence[str]) -> list[StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [StructField(k, by_name[k].dataType, True) for k in keep]


def _member_reader():
    """A self-contained function that reads members: name, an iterator over the lines and, instead of one, the fault.

    A member is unpacked in pieces, first to check it and then line by line, so it may be larger than
    the worker's memory. An archive that cannot be opened is one fault without a name.
    """

    def read_members(blob, wanted, encoding):
        import codecs
        import io
        import zipfile
        import zlib

        faults = (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, NotImplementedError, RuntimeError)

        def lines_of(member):
            with archive.open(member) as packed:
                for line in packed:
                    yield line.removesuffix(b"\n").removesuffix(b"\r").decode(encoding) if line.endswith(b"\n") else line.decode(encoding)

        try:
            archive = zipfile.ZipFile(io.BytesIO(blob))
        except zipfile.BadZipFile as error:
            yield None, None, str(error)
            return
        stored = {i.filename for i in archive.infolist()}
        for member in wanted:
            if member in stored:
                try:
                    decoder = codecs.getincrementaldecoder(encoding)()
                    with archive.open(member) as packed:
                        while piece := packed.read(1 << 20):
                            decoder.decode(piece)
                    decoder.decode(b"", final=True)
                except faults as error:
                    yield member, None, f"{type(error).__name__}: {error}"
                else:
                    yield member, lines_of(member), None

    return read_members


def zip_usability(
    df: DataFrame, members: Sequence[str] = RESULT_MEMBERS, encoding: str = "utf-8", content: str = "content", keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """One row per archive with the ``reason`` why it cannot be used; NULL if it has all members, readable."""
    keep_cols, wanted = list(keep), list(members)
    schema = StructType(_keep_fields(df, keep) + [StructField("reason", StringType())])
    read_members = _member_reader()

    def reason(blob):
        if blob is None:
            return "no content"
        missing = set(wanted)
        for member, _, fault in read_members(bytes(blob), wanted, encoding):
            if fault is not None:
                return fault if member is None else f"{member}: {fault}"
            missing.discard(member)
        return f"missing: {', '.join(sorted(missing))}" if missing else None

    def check(batches):
        import pandas as pd

        for pdf in batches:
            rows = [[*(getattr(row, k) for k in keep_cols), reason(getattr(row, content))] for row in pdf.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=[*keep_cols, "reason"], dtype=object)

    return df.select(*keep_cols, content).mapInPandas(check, schema)


def zip_faults(
    df: DataFrame, members: Sequence[str] = RESULT_MEMBERS, encoding: str = "utf-8", content: str = "content", keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Archives and named members that cannot be opened, unpacked or decoded: ``member`` and ``reason``.

    ``member`` is NULL where the whole archive is at fault.
    """
    keep_cols, wanted = list(keep), list(members)
    schema = StructType(_keep_fields(df, keep) + [StructField("member", StringType()), StructField("reason", StringType())])
    read_members = _member_reader()

    def check(batches):
        import pandas as pd

        for pdf in batches:
            rows = [
                [*(getattr(row, k) for k in keep_cols), member, fault]
                for row in pdf.itertuples(index=False)
                if getattr(row, content) is not None
                for member, _, fault in read_members(bytes(getattr(row, content)), wanted, encoding)
                if fault is not None
            ]
            if rows:
                yield pd.DataFrame(rows, columns=[*keep_cols, "member", "reason"], dtype=object)

    return df.select(*keep_cols, content).mapInPandas(check, schema)


def zip_list_members(df: DataFrame, content: str = "content", keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """One row per archive member: ``member`` name as stored and its uncompressed ``size``.

    Archives that cannot be opened give no rows; ``zip_faults`` lists them.
    """
    schema = StructType(
        _keep_fields(df, keep) + [StructField("member", StringType()), StructField("size", LongType())]
    )
    keep_cols = list(keep)

    def list_members(batches):
        import io
        import zipfile

        import pandas as pd

        for pdf in batches:
            out = {k: [] for k in keep_cols}
            out["member"], out["size"] = [], []
            for row in pdf.itertuples(index=False):
                blob = getattr(row, content)
                if blob is None:
                    continue
                try:
                    infos = zipfile.ZipFile(io.BytesIO(bytes(blob))).infolist()
                except zipfile.BadZipFile:
                    continue
                for info in infos:
                    if info.is_dir():
                        continue
                    for k in keep_cols:
                        out[k].append(getattr(row, k))
                    out["member"].append(info.filename)
                    out["size"].append(info.file_size)
            if out["member"]:
                yield pd.DataFrame(out, columns=keep_cols + ["member", "size"])

    return df.select(*keep_cols, content).mapInPandas(list_members, schema)


def zip_extract_lines(
    df: DataFrame,
    members: Sequence[str] = RESULT_MEMBERS,
    encoding: str = "utf-8",
    content: str = "content",
    keep: Sequence[str] = ("file_path",),
    with_header: bool = False,
    positions_of: Sequence[str] = (),
    families: Sequence[str] = (),
    sep: str = ";",
) -> DataFrame:
    """Lines of the named members of every archive: ``member, line_no`` (from 1) ``, value``.

    Lines end at LF or CRLF; the terminator is not part of the value, and a
    final empty line after the last terminator gives no row. Other members
    give no rows, nor do archives and members that cannot be read, which
    ``zip_faults`` lists.

    With ``with_header`` every line also carries ``header``, its member's
    first line. With ``positions_of`` every line carries ``positions``: the
    1-based position of each named column in its member's header (0 when
    absent), found once per member. With ``families`` (column-name prefixes
    of numbered families such as ``Partei1, Partei2, ...``) every line
    carries ``family_positions``: per family, the positions of its numbered
    columns in number order, aligned to the first family's numbers, and
    ``families_uneven`` when the families do not have the same numbers.
    Later steps then read fields by position with plain, code-generated
    expressions instead of searching the header on every line.
    """
    schema = StructType(
        _keep_fields(df, keep)
        + [
            StructField("member", StringType()),
            StructField("line_no", IntegerType()),
            StructField("value", StringType()),
        ]
        + ([StructField("header", StringType())] if with_header else [])
        + ([StructField("positions", ArrayType(IntegerType()))] if positions_of else [])
        + (
            [
                StructField("family_positions", ArrayType(ArrayType(IntegerType()))),
                StructField("families_uneven", BooleanType()),
            ]
            if families
            else []
        )
    )
    keep_cols = list(keep)
    wanted = list(members)
    names = (
        keep_cols
        + ["member", "line_no", "value"]
        + (["header"] if with_header else [])
        + (["positions"] if positions_of else [])
        + (["family_positions", "families_uneven"] if families else [])
    )
    add_header = with_header
    wanted_names = list(positions_of)
    prefixes = list(families)

    def header_positions(header):
        columns = header.split(sep)
        first = {}
        for i, name in enumerate(columns, start=1):
            first.setdefault(name, i)
        fixed = [first.get(n, 0) for n in wanted_names]
        numbered = []
        for prefix in prefixes:
            found = {}
            for i, name in enumerate(columns, start=1):
                rest = name[len(prefix):]
                if name.startswith(prefix) and rest.isdigit():
                    found.setdefault(int(rest), i)
            numbered.append(found)
        order = sorted(numbered[0]) if numbered else []
        aligned = [[f.get(k, 0) for k in order] for f in numbered]
        uneven = any(set(f) != set(numbered[0]) for f in numbered)
        return fixed, aligned, uneven
    batch_rows = _BATCH_ROWS
    read_members = _member_reader()

    def extract(batches):
        import pandas as pd

        for pdf in batches:
            out = {n: [] for n in names}
            for row in pdf.itertuples(index=False):
                blob = getattr(row, content)
                if blob is None:
                    continue
                for member, lines, fault in read_members(bytes(blob), wanted, encoding):
                    if fault is None:
                        head = None
                        for no, line in enumerate(lines, start=1):
                            if head is None:
                                head = line
                                fixed, aligned, uneven = header_positions(head)
                            for k in keep_cols:
                                out[k].append(getattr(row, k))
                            out["member"].append(member)
                            out["line_no"].append(no)
                            out["value"].append(line)
                            if add_header:
                                out["header"].append(head)
                            if wanted_names:
                                out["positions"].append(fixed)
                            if prefixes:
                                out["family_positions"].append(aligned)
                                out["families_uneven"].append(uneven)
                            if len(out["value"]) >= batch_rows:
                                yield pd.DataFrame(out, columns=names)
                                out = {n: [] for n in names}
            if out["value"]:
                yield pd.DataFrame(out, columns=names)

    return df.select(*keep_cols, content).mapInPandas(extract, schema)
