"""The mappings by target table, and the visit group in load order.

Load order matters where a mapping looks codes up in a table another mapping
fills: ``ipt`` before ``ipt_order_no``, both ``ipt_order_no`` and
``drugusage`` before ``opitemrece``, and ``lab_head`` before ``lab_order``
and ``lab_order_service``.  The visit group lists the mappings whose source
tables every hospital extract has; ``opdscreen_cc_list``,
``patient_history_hpi`` and ``rcpt_debt`` need tables some extracts lack and
are loaded by name.
"""

from __future__ import annotations

from carryover.plans.recipes import (admissions, billing, labs, ovstdiag, patients, screening,
                                     symptoms, visits)

RECIPES = {
    "patient": patients.PATIENT,
    "ovst": visits.OVST,
    "visit_pttype": visits.VISIT_PTTYPE,
    "ovstdiag": ovstdiag.RECIPE,
    "oapp": visits.OAPP,
    "opdscreen": screening.OPDSCREEN,
    "opdscreen_cc_list": symptoms.OPDSCREEN_CC_LIST,
    "patient_history_hpi": symptoms.PATIENT_HISTORY_HPI,
    "ipt": admissions.IPT,
    "ipt_pttype": admissions.IPT_PTTYPE,
    "iptdiag": admissions.IPTDIAG,
    "ipt_order_no": admissions.IPT_ORDER_NO,
    "drugusage": billing.DRUGUSAGE,
    "opitemrece": billing.OPITEMRECE,
    "rcpt_debt": billing.RCPT_DEBT,
    "rcpt_print": billing.RCPT_PRINT,
    "lab_head": labs.LAB_HEAD,
    "lab_order": labs.LAB_ORDER,
    "lab_order_service": labs.LAB_ORDER_SERVICE,
}

VISIT_GROUP = ("ovst", "visit_pttype", "opdscreen", "ovstdiag", "oapp", "ipt", "ipt_pttype", "iptdiag",
               "ipt_order_no", "drugusage", "opitemrece", "rcpt_print", "lab_head", "lab_order",
               "lab_order_service")


def with_dependencies(name: str) -> list[str]:
    """The tables to load, in order, so that ``name``'s lookups are filled."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in RECIPES[n].depends_on:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    return order
