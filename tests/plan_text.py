"""The formatted physical plan of a DataFrame as text."""

import contextlib
import io


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
