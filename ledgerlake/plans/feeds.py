"""Feed declarations: which files a feed reads, which sheet and header rows,
how headers map to typed columns, and how the target table is loaded.

A *feed* (``file_id``) is one kind of workbook landing weekly, monthly or by
hand. A feed has one or more *sheet specs*; each names the sheet (by name,
else by 0-based index, or every sheet), its 1-based header row(s), the field
mapping from stripped header text to a declared column, the target table and
its load mode.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Load modes.
OVERWRITE = "overwrite"          # replace the whole table
APPEND = "append"                # add rows, delete nothing
REPLACE_RANGE = "replace_range"  # replace rows dated within the batch's [min, max]
REPLACE_DAY = "replace_day"      # replace rows on the batch's latest date
REPLACE_MONTH = "replace_month"  # replace rows in the calendar month of the latest date
REPLACE_WHERE = "replace_where"  # replace rows matching a literal condition


@dataclass(frozen=True)
class Field:
    source: str      # stripped header text in the workbook
    column: str      # target column name
    declared: str    # declared type, e.g. varchar(100), numeric(18,2), date


@dataclass(frozen=True)
class SheetSpec:
    table: str
    header_row: int
    fields: tuple[Field, ...] = ()
    sheet_name: str | None = None
    sheet_index: int = 0
    all_sheets: bool = False
    two_row_header: bool = False
    load_mode: str = OVERWRITE
    derived: tuple[tuple[str, str], ...] = ()   # (column, declared type) added by the job
    discovered: bool = False                    # columns found by header text inside the job

    @property
    def data_start(self) -> int:
        """First data row: right below the (last) header row."""
        return self.header_row + (2 if self.two_row_header else 1)

    @property
    def label(self) -> str:
        if self.all_sheets:
            return "*"
        return self.sheet_name if self.sheet_name is not None else str(self.sheet_index)


@dataclass(frozen=True)
class Feed:
    file_id: str
    patterns: tuple[str, ...]
    sheets: tuple[SheetSpec, ...]
    source: str = "ketoan"
    hand_kept: bool = False
    extras: dict = field(default_factory=dict, hash=False, compare=False)


def _f(*triples) -> tuple[Field, ...]:
    return tuple(Field(*t) for t in triples)


_PARTNER_CUSTOMER = _f(
    ("Mã khách hàng", "Partner_Code", "varchar(100)"),
    ("Tên khách hàng", "Partner_Name", "text"),
    ("Địa chỉ", "Address", "text"),
    ("Mã số thuế", "Tax", "varchar(50)"),
)
_PARTNER_SUPPLIER = _f(
    ("Mã nhà cung cấp", "Partner_Code", "varchar(100)"),
    ("Tên nhà cung cấp", "Partner_Name", "text"),
    ("Địa chỉ", "Address", "text"),
    ("Mã số thuế", "Tax", "varchar(50)"),
)

_OUTWARD = _f(
    ("Ngày hạch toán", "Posting_Date", "date"),
    ("Số chứng từ", "Voucher_No", "varchar(100)"),
    ("Số hóa đơn", "Invoice_No", "varchar(100)"),
    ("Ngày hóa đơn", "Invoice_Date", "date"),
    ("Mã kho", "Warehouse_Code", "varchar(100)"),
    ("Mã hàng", "Product_Code", "varchar(255)"),
    ("Mã khách hàng", "Partner_Code", "varchar(100)"),
    ("Loại tiền", "Currency", "varchar(50)"),
    ("Tỷ giá", "Exchange_Rate", "float"),
    ("Tổng số lượng bán", "Outward_Quantity", "float"),
    ("Doanh số bán", "Outward_Value", "float"),
)
_INWARD = _f(
    ("Ngày hạch toán", "Posting_Date", "date"),
    ("Số chứng từ", "Voucher_No", "varchar(100)"),
    ("Số hóa đơn", "Invoice_No", "varchar(100)"),
    ("Ngày hóa đơn", "Invoice_Date", "date"),
    ("Mã kho", "Warehouse_Code", "varchar(100)"),
    ("Mã hàng", "Product_Code", "varchar(255)"),
    ("Mã nhà cung cấp", "Partner_Code", "varchar(100)"),
    ("Loại tiền", "Currency", "varchar(50)"),
    ("Tỷ giá", "Exchange_Rate", "float"),
    ("Số lượng mua", "Inward_Quantity", "float"),
    ("Giá trị mua", "Inward_Value", "numeric(18,2)"),
)
_CASHFLOW = _f(
    ("Ngày hạch toán", "Posting_Date", "date"),
    ("Ngày chứng từ", "Voucher_Date", "date"),
    ("Số chứng từ", "Voucher_No", "varchar(100)"),
    ("Diễn giải chung", "Description", "varchar(500)"),
    ("TK đối ứng", "Reciprocal_Account", "varchar(50)"),
    ("Mã đối tượng", "Partner_Code", "varchar(100)"),
    ("Phát sinh Nợ", "Debit_Amount", "numeric(18,2)"),
    ("Phát sinh Có", "Credit_Amount", "numeric(18,2)"),
    ("Dư Nợ", "Debit_Balance", "numeric(18,2)"),
    ("Dư Có", "Credit_Balance", "numeric(18,2)"),
)
_RECEIVABLE = _f(
    ("Ngày hạch toán", "Posting_Date", "date"),
    ("Số chứng từ", "Voucher_No", "varchar(100)"),
    ("Số hóa đơn", "Invoice_No", "varchar(100)"),
    ("Ngày hóa đơn", "Invoice_Date", "date"),
    ("Diễn giải", "Description", "varchar(500)"),
    ("Mã khách hàng", "Partner_Code", "varchar(100)"),
    ("TK đối ứng", "Reciprocal_Account", "varchar(50)"),
    ("Phát sinh Nợ_Số tiền", "Debit_Amount", "numeric(18,2)"),
    ("Phát sinh Có_Số tiền", "Credit_Amount", "numeric(18,2)"),
    ("Dư Nợ_Số tiền", "Ending_Debit_Balance", "numeric(18,2)"),
    ("Dư Có_Số tiền", "Ending_Credit_Balance", "numeric(18,2)"),
    ("Loại tiền", "Currency", "varchar(10)"),
    ("Tỷ giá", "Exchange_Rate", "numeric(18,4)"),
)
_PAYABLE = _f(
    ("Mã nhà cung cấp", "Partner_Code", "varchar(100)"),
    ("Ngày hạch toán", "Posting_Date", "date"),
    ("Số chứng từ", "Voucher_No", "varchar(100)"),
    ("Số hóa đơn", "Invoice_No", "varchar(100)"),
    ("Ngày hóa đơn", "Invoice_Date", "date"),
    ("Diễn giải", "Description", "varchar(500)"),
    ("TK đối ứng", "Reciprocal_Account", "varchar(50)"),
    ("Loại tiền", "Currency", "varchar(10)"),
    ("Tỷ giá", "Exchange_Rate", "numeric(18,4)"),
    ("Phát sinh Nợ_Số tiền", "Debit_Amount", "numeric(18,2)"),
    ("Phát sinh Có_Số tiền", "Credit_Amount", "numeric(18,2)"),
    ("Dư Nợ_Số tiền", "Ending_Debit_Balance", "numeric(18,2)"),
    ("Dư Có_Số tiền", "Ending_Credit_Balance", "numeric(18,2)"),
)
_REPORT_ITEM_DERIVED = (
    ("Item_ID", "varchar(100)"), ("Report_Type", "varchar(50)"), ("Item_Code", "varchar(50)"),
    ("Item_Name", "varchar(500)"), ("Parent_ID", "varchar(100)"), ("Sort_Index", "integer"),
)
_PLAN_DERIVED = (("Indicator_Code", "varchar(100)"), ("Month", "date"),
                 ("Target_Amount", "numeric(18,2)"))

CREDIT_SHEET = "Theo dõi vay NH"
CREDIT_SIDE_SHEET = "Tổng hợp"
COLLATERAL_SHEET = "TSBĐ Bank"

FEEDS: tuple[Feed, ...] = (
    Feed("dim_partner_khach_hang", ("Danh_sach_khach_hang*.xlsx",), (
        SheetSpec("Dim_Partner", 3, _PARTNER_CUSTOMER, derived=(("Partner_Group", "varchar(100)"),)),)),
    Feed("dim_partner_nha_cung_cap", ("Danh_sach_nha_cung_cap*.xlsx",), (
        SheetSpec("Dim_Partner", 3, _PARTNER_SUPPLIER, derived=(("Partner_Group", "varchar(100)"),)),)),
    Feed("dim_account", ("Danh_sach_he_thong_tai_khoan*.xlsx",), (
        SheetSpec("Dim_Account", 3, _f(("Số tài khoản", "Account_No", "varchar(50)"),
                                       ("Tên tài khoản", "Account_Name", "varchar(500)")),
                  derived=(("Account_BANK", "varchar(100)"),)),)),
    Feed("dim_account_number", ("Danh_sach_tai_khoan_ngan_hang*.xlsx",), (
        SheetSpec("Dim_AccountNumber", 3, _f(("Số tài khoản", "Account_Bank", "varchar(100)"),
                                             ("Tên ngân hàng", "Bank_Name", "varchar(255)")),
                  derived=(("Bank_Code", "varchar(50)"),)),)),
    Feed("dim_bank", ("Danh_sach_ngan_hang*.xlsx",), (
        SheetSpec("Dim_Bank", 3, _f(("Tên viết tắt", "Bank_Code", "varchar(50)"),
                                    ("Tên đầy đủ", "Bank_Name", "varchar(500)")),
                  derived=(("Code1", "varchar(50)"), ("Code2", "varchar(50)"))),), hand_kept=True),
    Feed("dim_warehouse", ("Danh_sach_kho*.xlsx",), (
        SheetSpec("Dim_Warehouse", 3, _f(("Mã kho", "Warehouse_Code", "varchar(100)"),
                                         ("Tên kho", "Warehouse_Name", "varchar(255)"))),)),
    Feed("dim_product", ("Danh_sach_hang_hoa_dich_vu*.xlsx",), (
        SheetSpec("Dim_Product", 3, _f(("Mã", "Product_Code", "varchar(255)"),
                                       ("Tên", "Product_Name", "text"),
                                       ("Đơn vị tính chính", "Unit_of_Measure", "varchar(50)")),
                  all_sheets=True, derived=(("Product_Category", "varchar(100)"),)),)),
    Feed("dim_report_item_b01", ("B01*DN*.xlsx",), (
        SheetSpec("Dim_ReportItem", 12, derived=_REPORT_ITEM_DERIVED, discovered=True,
                  load_mode=REPLACE_WHERE),)),
    Feed("dim_report_item_b02", ("B02*DN*.xlsx",), (
        SheetSpec("Dim_ReportItem", 7, derived=_REPORT_ITEM_DERIVED, discovered=True,
                  load_mode=REPLACE_WHERE),)),
    Feed("fact_inventory_outward", ("So_chi_tiet_ban_hang*.xlsx",), (
        SheetSpec("Fact_InventoryOutward", 8, _OUTWARD, load_mode=REPLACE_RANGE,
                  derived=(("ID", "integer"),)),)),
    Feed("fact_inventory_inward", ("So_chi_tiet_mua_hang*.xlsx",), (
        SheetSpec("Fact_InventoryInward", 8, _INWARD, load_mode=REPLACE_RANGE,
                  derived=(("ID", "integer"),)),)),
    Feed("fact_inventory_balance", ("Tong_hop_ton_kho*.xlsx",), (
        SheetSpec("Fact_Inventory_Balance", 8, _f(
            ("Mã kho", "Warehouse_Code", "varchar(100)"),
            ("Mã hàng", "Product_Code", "varchar(255)"),
            ("Cuối kỳ_Số lượng", "Ending_Quantity", "float"),
            ("Cuối kỳ_Giá trị", "Ending_Value", "numeric(18,2)")),
            two_row_header=True, load_mode=REPLACE_DAY,
            derived=(("ID", "integer"), ("Snapshot_Date", "date"))),)),
    Feed("fact_cashflow", ("So_chi_tiet_cac_tai_khoan*.xlsx",), (
        SheetSpec("Fact_CashFlow", 8, _CASHFLOW, all_sheets=True, load_mode=REPLACE_RANGE,
                  derived=(("ID", "integer"), ("Account_No", "varchar(50)"))),)),
    Feed("fact_income_statement", ("B02*DN*.xlsx",), (
        SheetSpec("Fact_IncomeStatement", 7, _f(
            ("Mã số", "Indicator_Code", "varchar(100)"),
            ("Chỉ tiêu", "Indicator_Name", "varchar(500)"),
            ("Kỳ này", "Current_Period_Amount", "numeric(18,2)")),
            load_mode=REPLACE_MONTH,
            derived=(("Month", "date"), ("YTD_Amount", "numeric(18,2)"))),)),
    Feed("fact_business_plan", ("Ke_hoach_kinh_doanh*.xlsx",), (
        SheetSpec("Fact_BusinessPlan", 5, sheet_name="KQKD_pa1", derived=_PLAN_DERIVED,
                  discovered=True),
        SheetSpec("Fact_BusinessPlan", 1, sheet_name="CĐKT_pa1", derived=_PLAN_DERIVED,
                  discovered=True, load_mode=APPEND),
        SheetSpec("Fact_BusinessPlan", 1, sheet_name="Target_Vong_Quay", derived=_PLAN_DERIVED,
                  discovered=True, load_mode=APPEND),
    ), source="noibo", hand_kept=True),
    Feed("fact_balance_sheet", ("B01*DN*.xlsx",), (
        SheetSpec("Fact_BalanceSheet", 12, _f(
            ("Mã số", "Indicator_Code", "varchar(100)"),
            ("Số cuối kỳ", "Ending_Balance", "numeric(18,2)"),
            ("Số đầu kỳ", "Beginning_Balance", "numeric(18,2)")),
            load_mode=REPLACE_MONTH, derived=(("Reporting_Date", "date"),)),)),
    Feed("fact_term_deposit", ("Hop_dong_tien_gui*.xlsx", "Hop_dong_tien_gui*.xlsm"), (
        SheetSpec("Fact_TermDeposit", 4, _f(
            ("STT", "STT", "integer"),
            ("SỐ SỔ", "Passbook_No", "varchar(100)"),
            ("BANK", "Bank_Code", "varchar(50)"),
            ("LS (%)", "Interest_Rate", "float"),
            ("KỲ HẠN", "Term", "integer"),
            ("TRỊ GIÁ GỐC", "Original_Amount", "numeric(18,2)"),
            ("GIÁ TRỊ CÒN LẠI", "Remaining_Value", "numeric(18,2)"),
            ("NGÀY GỬI", "Deposit_Date", "date"),
            ("NGÀY ĐÁO", "Maturity_Date", "date"),
            ("NGÀY T/TOÁN", "Settlement_Date", "date")),
            derived=(("ID", "integer"),)),), source="noibo", hand_kept=True),
    Feed("fact_accounts_receivable", ("Chi_tiet_cong_no_phai_thu_khach_hang*.xlsx",), (
        SheetSpec("Fact_AccountsReceivable", 8, _RECEIVABLE, two_row_header=True,
                  load_mode=REPLACE_RANGE, derived=(("ID", "integer"),)),)),
    Feed("fact_accounts_payable", ("Chi_tiet_cong_no_phai_tra_nha_cung_cap*.xlsx",), (
        SheetSpec("Fact_AccountsPayable", 8, _PAYABLE, two_row_header=True,
                  load_mode=REPLACE_RANGE, derived=(("ID", "integer"),)),)),
    Feed("fact_credit_limit_summary", ("*bc_tin_dung*.xlsx",), (
        SheetSpec("Fact_CreditLimitSummary", 1, _f(
            ("STT", "STT", "varchar(50)"),
            ("NH", "Bank_Code", "varchar(50)"),
            ("Tổng HMTD", "Granted_Limit", "numeric(18,2)"),
            ("Dư nợ gốc", "Principal_Balance", "numeric(18,2)"),
            ("Số tiền còn được giải ngân", "Remaining_Disbursement", "numeric(18,2)")),
            sheet_name=CREDIT_SHEET,
            derived=(("ID", "integer"), ("Credit_Limit", "numeric(18,2)"),
                     ("Limit_Type", "varchar(50)"), ("Interest_Rate", "float"))),),
        source="noibo", hand_kept=True),
    Feed("fact_loan", ("*bc_tin_dung*.xlsx",), (
        SheetSpec("Fact_Loan", 12, _f(
            ("NH", "Bank_Code", "varchar(50)"),
            ("Nhập Số khế ước", "Contract_No", "varchar(100)"),
            ("Nhập Số tiền vay gốc", "Total_Credit_Limit", "numeric(18,2)"),
            ("Dư nợ gốc còn lại", "Remaining_Principal", "numeric(18,2)"),
            ("Lãi suất vay ban đầu", "Interest_Rate", "float"),
            ("Ngày giải ngân", "Disbursement_Date", "date"),
            ("Ngày đáo hạn", "Maturity_Date", "date"),
            ("Số tiền trả gốc", "Principal_Payment_Amount", "numeric(18,2)")),
            sheet_name=CREDIT_SHEET, derived=(("ID", "integer"),)),),
        source="noibo", hand_kept=True),
    Feed("fact_collateral", ("*bc_tin_dung*.xlsx",), (
        SheetSpec("Fact_Collateral", 2, _f(
            ("Loại TS", "Collateral_Type", "varchar(50)"),
            ("Giá trị thẩm định (VNĐ)", "Appraised_Value", "numeric(18,2)"),
            ("Hệ số\n TSBĐ", "Collateral_Coefficient", "varchar(20)"),
            ("Giá trị cho vay (VNĐ)", "Loan_Value", "numeric(18,2)"),
            ("Số tiền được vay", "Max_Loan_Amount", "numeric(18,2)")),
            sheet_name=COLLATERAL_SHEET,
            derived=(("Row_ID", "integer"), ("Bank_Code", "varchar(50)"))),),
        source="noibo", hand_kept=True),
)

FEEDS_BY_ID: dict[str, Feed] = {f.file_id: f for f in FEEDS}

# Feeds whose table another feed's job reads: they load first.
PRIORITY_FEEDS: tuple[str, ...] = ("dim_bank",)


def feed(file_id: str) -> Feed:
    try:
        return FEEDS_BY_ID[file_id]
    except KeyError:
        raise KeyError(f"unknown feed {file_id!r}") from None


def sheet_spec(file_id: str, index: int = 0) -> SheetSpec:
    return feed(file_id).sheets[index]
