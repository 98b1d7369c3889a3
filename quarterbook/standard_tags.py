"""The default tag dictionary and fallback rules, used when a data folder does not provide its own."""

from __future__ import annotations

from typing import NamedTuple


class TagRule(NamedTuple):
    """Maps a tag to `kpi` when the selected field matches `pattern` and does not match `unless_pattern`.

    `applies_to` selects the field: 'plabel' for the presentation label in a statement of type `stmt`,
    'tlabel' for the taxonomy label, 'tag' for the tag name. A lower `rule_no` takes precedence.
    """

    rule_no: int
    applies_to: str
    kpi: str
    pattern: str
    unless_pattern: str | None = None
    stmt: str | None = None


# The standard US GAAP and IFRS tags that map to each KPI, in priority order.
STANDARD_TAGS = {
    "revenue": (
        "Revenues",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "SalesRevenueNet",
        "SalesRevenueGoodsNet",
        "SalesRevenueServicesNet",
        "OperatingRevenues",
        "Revenue",
        "RevenueFromContractWithCustomerIncludingAssessedTax",
        "RevenueFromContractsWithCustomers",
        "InterestAndDividendIncomeOperating",
        "InterestIncomeOperating",
        "RevenuesTotal",
        "RealEstateRevenue",
        "OilAndGasRevenue",
        "FinancialServicesRevenue",
        "ElectricUtilityRevenue",
        "ServiceRevenue",
        "TotalRevenues",
        "RevenuesNetOfInterestExpense",
    ),
    "cost_of_revenue": (
        "CostOfGoodsAndServicesSold",
        "CostOfRevenue",
        "CostOfGoodsSold",
        "CostOfSales",
        "CostOfServices",
        "CostOfServicesSold",
        "CostOfGoodsAndServiceExcludingDepreciationDepletionAndAmortization",
        "CostOfSalesTotal",
        "CostOfDirectMaterialsAndLabor",
        "CostOfGoodsAndServicesSoldSubjectToOperatingLeases",
    ),
    "gross_profit": ("GrossProfit", "GrossMargin"),
    "operating_income": (
        "OperatingIncomeLoss",
        "ProfitLossFromOperatingActivities",
        "OperatingProfitLoss",
        "OperatingIncome",
        "OperatingLoss",
    ),
    "depreciation_amortization": (
        "DepreciationDepletionAndAmortization",
        "DepreciationAndAmortization",
        "Depreciation",
        "AmortizationOfIntangibleAssets",
        "DepreciationAmortizationAndOther",
        "DepreciationAmortizationAndImpairment",
        "DepreciationExpense",
        "AmortizationExpense",
        "DepreciationAndAmortizationExpense",
        "AmortisationExpense",
        "DepreciationAmortisationExpense",
        "AmortisationOfIntangibleAssets",
        "DepreciationDepletionAndAmortizationExpense",
        "DepreciationNonproduction",
        "DepreciationProduction",
    ),
    "income_before_tax": (
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest",
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesForeignAndDomestic",
        "IncomeLossBeforeIncomeTaxesMinorityInterestAndExtraordinaryItems",
        "ProfitLossBeforeTax",
        "ProfitLossBeforeIncomeTax",
        "IncomeLossBeforeIncomeTaxes",
    ),
    "net_income": (
        "NetIncomeLoss",
        "NetIncomeLossAvailableToCommonStockholdersBasic",
        "ProfitLoss",
        "ProfitLossAttributableToOwnersOfParent",
        "ProfitLossAttributableToOwners",
        "ComprehensiveIncomeNetOfTax",
    ),
    "total_assets": ("Assets", "AssetsTotal"),
    "total_liabilities": ("Liabilities", "LiabilitiesTotal"),
    "equity": (
        "StockholdersEquity",
        "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
        "Equity",
        "EquityAttributableToOwnersOfParent",
    ),
    "receivables": (
        "AccountsReceivableNetCurrent",
        "AccountsAndNotesReceivableNetCurrent",
        "AccountsReceivableNet",
        "TradeAndOtherCurrentReceivables",
        "TradeReceivables",
        "CurrentTradeReceivables",
    ),
    "payables": (
        "AccountsPayableCurrent",
        "AccountsPayable",
        "TradeAndOtherCurrentPayables",
        "TradePayables",
        "CurrentTradePayables",
    ),
    "inventory": (
        "InventoryNet",
        "InventoryRawMaterials",
        "Inventories",
        "InventoriesTotal",
        "InventoryFinishedGoods",
    ),
    "operating_cash_flow": (
        "NetCashProvidedByUsedInOperatingActivities",
        "CashFlowsFromUsedInOperatingActivities",
        "CashFlowFromUsedInOperatingActivities",
        "NetCashFlowsFromUsedInOperatingActivities",
    ),
    "investing_cash_flow": (
        "NetCashProvidedByUsedInInvestingActivities",
        "CashFlowsFromUsedInInvestingActivities",
        "NetCashFlowsFromUsedInInvestingActivities",
    ),
    "financing_cash_flow": (
        "NetCashProvidedByUsedInFinancingActivities",
        "CashFlowsFromUsedInFinancingActivities",
        "NetCashFlowsFromUsedInFinancingActivities",
    ),
    "capex": (
        "PaymentsToAcquirePropertyPlantAndEquipment",
        "PaymentsToAcquireProductiveAssets",
        "PaymentsToAcquirePropertyPlantAndEquipmentAndIntangibleAssets",
        "PurchaseOfPropertyPlantAndEquipment",
        "PurchaseOfIntangibleAssets",
        "PaymentsForPurchaseOfPropertyPlantAndEquipment",
    ),
}

# Tag name substrings that indicate a change or adjustment to an amount, not the amount itself.
MOVEMENT_TAG_PATTERN = (
    "IncreaseDecrease|Proceeds|Payments|Receipts|CashProvided|Adjustments|Reconciliation|EffectOf|CashEquivalents|"
    "Inflow|Outflow|OperatingActivities|InvestingActivities|FinancingActivities|Amortization|Depreciation"
)

# The label and name patterns for tags not in the dictionary, in order of precedence.
STANDARD_RULES = (
    TagRule(1, "plabel", "depreciation_amortization", "depreciat|amortiz", stmt="IS"),
    TagRule(2, "plabel", "depreciation_amortization", "depreciat|amortiz", stmt="CF"),
    TagRule(
        3,
        "plabel",
        "capex",
        "property.*plant.*equipment|capital expenditure",
        stmt="CF",
    ),
    TagRule(
        4,
        "plabel",
        "cost_of_revenue",
        "cost of sales|cost of revenue|cost of goods",
        stmt="IS",
    ),
    TagRule(5, "plabel", "gross_profit", "gross profit|gross margin", stmt="IS"),
    TagRule(
        6,
        "plabel",
        "operating_income",
        "operating income|operating loss|operating profit",
        stmt="IS",
    ),
    TagRule(
        7,
        "tlabel",
        "depreciation_amortization",
        "depreciation.*amortization|depreciation expense|amortization expense",
    ),
    TagRule(
        8,
        "tlabel",
        "revenue",
        "revenue from contract with customer|sales revenue net|total revenues",
    ),
    TagRule(9, "tag", "revenue", "Revenue|Sales|Turnover", MOVEMENT_TAG_PATTERN),
    TagRule(
        10,
        "tag",
        "cost_of_revenue",
        "CostOfGoods|CostOfSales|CostOfRevenue|CostOfServices",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        11, "tag", "gross_profit", "^GrossProfit$|^GrossMargin$", MOVEMENT_TAG_PATTERN
    ),
    TagRule(
        12,
        "tag",
        "operating_income",
        "^OperatingIncomeLoss$|^OperatingIncome$|^OperatingProfitLoss$|^ProfitLossFromOperatingActivities$",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        13,
        "tag",
        "depreciation_amortization",
        "DepreciationAndAmortization|DepreciationExpense|AmortizationExpense|AmortisationExpense",
    ),
    TagRule(
        14,
        "tag",
        "income_before_tax",
        "BeforeTax|BeforeIncomeTax",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        15,
        "tag",
        "net_income",
        "^NetIncomeLoss$|^ProfitLoss$|^NetIncome$|^ComprehensiveIncome$",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(16, "tag", "total_assets", "^Assets$|^AssetsTotal$", MOVEMENT_TAG_PATTERN),
    TagRule(
        17,
        "tag",
        "total_liabilities",
        "^Liabilities$|^LiabilitiesTotal$",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        18,
        "tag",
        "equity",
        "^StockholdersEquity$|^Equity$|^EquityAttributableToOwners$",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        19,
        "tag",
        "receivables",
        "AccountsReceivable|TradeReceivables|CurrentReceivables",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        20,
        "tag",
        "payables",
        "AccountsPayable|TradePayables|CurrentPayables",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        21,
        "tag",
        "inventory",
        "InventoryNet|Inventories|InventoryRawMaterials",
        MOVEMENT_TAG_PATTERN,
    ),
    TagRule(
        22,
        "tag",
        "operating_cash_flow",
        "CashProvidedByUsedInOperatingActivities|CashFlowsFromUsedInOperatingActivities|"
        "CashFlowFromUsedInOperatingActivities",
    ),
    TagRule(
        23,
        "tag",
        "investing_cash_flow",
        "CashProvidedByUsedInInvestingActivities|CashFlowsFromUsedInInvestingActivities",
    ),
    TagRule(
        24,
        "tag",
        "financing_cash_flow",
        "CashProvidedByUsedInFinancingActivities|CashFlowsFromUsedInFinancingActivities",
    ),
    TagRule(
        25,
        "tag",
        "capex",
        "PaymentsToAcquirePropertyPlantAndEquipment|PurchaseOfPropertyPlantAndEquipment",
    ),
)
