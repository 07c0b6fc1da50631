"""Parameters of the wait-page price test and the definitions of its five funnels."""

from __future__ import annotations

import datetime as _dt

from cohortlab.operators.experiment import ExperimentSpec
from cohortlab.operators.funnel import (
    COHORT_USERS,
    EVENT_ACTORS,
    ORDERS,
    PER_ORDER,
    RAW,
    Clause,
    Funnel,
    Step,
)

# Customer app events the funnels read (12 names).
USER_FUNNEL_EVENTS = (
    "waitACK_report_click", "raise_fee_popup_expo", "fee_popup_click", "waitACK_show",
    "button_click_event", "wait_show_click", "raise_fee_module_expo", "raise_fee_driver_expo",
    "raise_fee_module_click", "raise_fee_driver_click", "waitpage_popup_click", "waitpage_popup_expo",
)

# Driver app events of the bid funnel (3 names).
DRIVER_FUNNEL_EVENTS = (
    "order_details_element_expo", "order_details_page_click", "order_extra_price_popup_click",
)

# The test: id, window of assignment days, snapshot day of the order tables, and the minimum
# version code per client (1 and 2).
WAITPAGE_TEST = ExperimentSpec(
    test_id=20417,
    start=_dt.date(2026, 3, 2),
    end=_dt.date(2026, 3, 15),
    snapshot=_dt.date(2026, 3, 15),
    minimums={1: 6685, 2: 6684},
    user_events=USER_FUNNEL_EVENTS,
    driver_events=DRIVER_FUNNEL_EVENTS,
)


def _c(event: str, positive: tuple = (), **props) -> Clause:
    return Clause(event, tuple((k, v if isinstance(v, tuple) else (v,)) for k, v in props.items()), positive)


# Customer raises the price: distinct (user, order) per step.
USER_RAISE = Funnel("user_raise_funnel", (
    Step("raise_click", (_c("waitACK_report_click", module_name=("raise", "raise_again")),)),
    Step("above_bid_popup", (_c("raise_fee_popup_expo", popup_name="above_bid"),)),
    Step("raise_again_click", (_c("waitACK_report_click", module_name="raise_again"),)),
    Step("pick_lower_click", (_c("fee_popup_click", module_name="pick_lower"),)),
), actors=EVENT_ACTORS)

# Old tip entry on both phone platforms; an event fitting both platforms' rules counts once.
LEGACY_TIP = Funnel("legacy_tip_clicks", (
    Step("legacy_tip_click", (
        _c("waitACK_show", add_tips="tap_tip_entry", button_type="tip", button_source="matching_page"),
        _c("button_click_event", add_tips="tap_tip_entry", button_type="tip", button_source="matching_page"),
        _c("wait_show_click", button_type="tip_entry"),
        _c("waitACK_show", add_tips="tap_tip"),
        _c("button_click_event", button_type="tip", button_source="matching_page", order_status="matching"),
    )),
), actors=EVENT_ACTORS)

# Driver side: distinct (driver, order) pairs with a known driver, and distinct orders.
DRIVER_BID = Funnel("driver_bid_funnel", (
    Step("bid_button_expo", (_c("order_details_element_expo", element_name="bid"),)),
    Step("bid_button_click", (_c("order_details_page_click", page_click="bid"),)),
    Step("bid_submit", (_c("order_extra_price_popup_click", popup_name="bid", button_name="submit_bid"),)),
), actors=ORDERS, count_null_actor=False)

# Customer sees and accepts driver bids: distinct orders, except the second check that counts rows.
BID_ACCEPTANCE = Funnel("bid_acceptance_funnel", (
    Step("driver_amount_expo", (_c("raise_fee_module_expo", positive=("driver_amount",)),), PER_ORDER),
    Step("driver_card_expo", (_c("raise_fee_driver_expo"),), PER_ORDER),
    Step("module_accept_click", (_c("raise_fee_module_click", module_name="accept"),), PER_ORDER),
    Step("driver_accept_click", (_c("raise_fee_driver_click"),), PER_ORDER),
    Step("second_check_ok", (_c("fee_popup_click", module_name="ok",
                                popup_name=("accept_check", "second_check")),), RAW),
), actors=ORDERS)

# Prompts to change vehicle, time or note, counted against the cohort's users.
ORDER_EDIT = Funnel("order_edit_funnel", (
    Step("vehicle_popup_expo", (_c("waitpage_popup_expo", popup_name="vehicle"),), PER_ORDER),
    Step("vehicle_popup_confirm", (_c("waitpage_popup_click", popup_name="vehicle", module_name="confirm"),),
         PER_ORDER),
    Step("time_popup_expo", (_c("waitpage_popup_expo", popup_name="time"),), RAW),
    Step("note_popup_expo", (_c("waitpage_popup_expo", popup_name="note"),), RAW),
    Step("note_popup_confirm", (_c("waitpage_popup_click", popup_name="note", module_name="confirm"),), RAW),
), actors=COHORT_USERS)

USER_FUNNELS = (USER_RAISE, LEGACY_TIP, BID_ACCEPTANCE, ORDER_EDIT)
DRIVER_FUNNELS = (DRIVER_BID,)
ALL_FUNNELS = USER_FUNNELS + DRIVER_FUNNELS
