"""Motor insurance feed definitions: subject keywords, sheet layouts and table columns."""

from __future__ import annotations

from dataclasses import replace

from claimdock.feeds.filters import HasNumber, TextEndsWith, TextEquals
from claimdock.feeds.spec import AMOUNT, DATE, Feed, Field

#: Labels and sentinel values used in the source sheets.
HOME_BRANCH = "深圳分公司"
BRANCH_SUFFIX = "分公司"
CLAIM_NUMBER_TITLE = "报案号"
TOTAL_ROW_LABEL = "合计"
NO_PLATE_PLACEHOLDER = "暂未上牌"
CATCH_ALL_CLAIM = "RC0000000000"

#: Written-off vehicles inspected by the home branch.
TOTAL_LOSS = Feed(
    name="total_loss",
    keyword="全损",
    row_filter=TextEquals(10, HOME_BRANCH),
    fields=(
        Field(0, "notificationtime", DATE),
        Field(1, "serial_no"),
        Field(2, "branch_name"),
        Field(3, "notificationno", strip=True),
        Field(4, "ask_price_no"),
        Field(5, "ask_price_start", DATE),
        Field(6, "ask_price_end", DATE),
        Field(7, "ask_price_valid"),
        Field(8, "ins_branch"),
        Field(9, "ins_bmz"),
        Field(10, "ck_branch"),
        Field(11, "ck_bmz"),
        Field(12, "ask_branch"),
        Field(13, "veh_usage"),
        Field(14, "veh_brand_model"),
        Field(15, "veh_plate_number", strip=True),
        Field(16, "veh_first_registration_date", DATE),
        Field(17, "is_insured"),
        Field(18, "veh_frame_number"),
        Field(19, "veh_serial_number"),
        Field(20, "veh_value_new", AMOUNT),
        Field(21, "veh_acc_value", AMOUNT),
        Field(22, "veh_ins_value", AMOUNT),
        Field(23, "all_damage_loss", AMOUNT),
        Field(24, "repair_cost", AMOUNT),
        Field(25, "damage_type"),
        Field(26, "m6_all_damage_loss", AMOUNT),
        Field(27, "normal_repair_cost", AMOUNT),
        Field(28, "top_auction_floor", AMOUNT),
        Field(29, "auction_comp"),
        Field(30, "is_top"),
        Field(31, "is_deduction"),
        Field(32, "auction_deduction", AMOUNT),
        Field(33, "commercial_close_date", DATE),
        Field(34, "close_deduction_date", DATE),
        Field(35, "claim_date", DATE),
        Field(36, "audit_date", DATE),
        Field(37, "repair_station"),
        Field(38, "survey_name"),
        Field(39, "audit_name"),
        Field(40, "ask_price_status"),
        Field(41, "accident_type"),
        Field(42, "is_system_start"),
    ),
    keys=("notificationno", "veh_plate_number"),
    latest_by="ask_price_start",
    label_position=4,
    amount="all_damage_loss",
)

#: Goodwill payments.
EX_GRATIA = Feed(
    name="ex_gratia",
    keyword="通融",
    row_filter=HasNumber(8),
    fields=(
        Field(0, "sectionname"),
        Field(1, "serial_no"),
        Field(2, "report_date", DATE, required=True),
        Field(3, "reporter"),
        Field(4, "notificationno", strip=True),
        Field(5, "insured", strip=True),
        Field(6, "before_discuss", AMOUNT),
        Field(7, "after_discuss", AMOUNT),
        Field(8, "tr_amount", AMOUNT),
        Field(9, "bmmc"),
        Field(10, "discuss_reson"),
    ),
    keys=("notificationno", "insured"),
    latest_by="report_date",
    label_position=4,
    amount="tr_amount",
)

CLAIM_FEEDS = (TOTAL_LOSS, EX_GRATIA)

#: Column-pruned claim feeds for jobs that only need keys, dates and amounts.
BRIEF_FEEDS = tuple(feed.brief() for feed in CLAIM_FEEDS)

#: Written-off vehicles for all branches. The key includes the branch, so keys never collide across branches.
TOTAL_LOSS_BY_BRANCH = replace(
    TOTAL_LOSS,
    name="branch_total_loss",
    reads=TOTAL_LOSS.name,
    row_filter=TextEndsWith(10, BRANCH_SUFFIX),
    fields=(*TOTAL_LOSS.fields, Field(10, "branch", strip=True)),
    keys=("branch", *TOTAL_LOSS.keys),
    folder_by="branch",
)

#: Salvage price inquiries, extracted from the total-loss reports of all branches.
SALVAGE_INQUIRY = Feed(
    name="salvage_inquiry",
    keyword=TOTAL_LOSS.keyword,
    reads=TOTAL_LOSS.name,
    row_filter=HasNumber(28, kinds=("number",)),
    fields=(
        Field(4, "ask_price_no", strip=True, required=True),
        Field(3, "notificationno", strip=True),
        Field(6, "ask_price_end", DATE),
        Field(28, "top_auction_floor", AMOUNT),
        Field(29, "auction_comp"),
    ),
    keys=("ask_price_no",),
    latest_by="ask_price_end",
    label_position=4,
    amount="top_auction_floor",
)
