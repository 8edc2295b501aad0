"""Column expressions for cleaning and deriving target values."""

from carryover.functions.dates import (add_years, clock_time, combine_date_time, day_start,
                                       formatted_timestamp, normalize_era, shift_bucket,
                                       whole_seconds)
from carryover.functions.identifiers import (admission_number, an_or_vn, braced_guid, guid32,
                                             random_guid32, split_area_code, visit_number)
from carryover.functions.numbers import (coerce_numeric, guarded_date, guarded_decimal,
                                         guarded_priority, line_amount, line_amount_or_zero,
                                         scaled_whole, split_pair, void_amount, void_status)
from carryover.functions.recode import recode, yes_no
from carryover.functions.text import (clean_text, concat_key, default_if_empty,
                                      escape_free_text, first_non_empty, fit_length, is_blank,
                                      normalize_icd10, pad_code, restrict_charset,
                                      strip_control, strip_leading_zeros)

__all__ = [name for name in dir() if not name.startswith("_")]
