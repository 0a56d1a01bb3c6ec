"""Column expressions: text cleaning, cell labels, names and SUS scoring."""

from factorlab.functions.cells import active_factors, cell_label, cell_order
from factorlab.functions.names import humanize_id
from factorlab.functions.parsing import parse_decimal, parse_flag, parse_whole_number, truncated_count
from factorlab.functions.scoring import sus_band, sus_band_order, sus_score

__all__ = [
    "active_factors", "cell_label", "cell_order", "humanize_id", "parse_decimal",
    "parse_flag", "parse_whole_number", "truncated_count", "sus_band",
    "sus_band_order", "sus_score",
]
