"""Invoice template constants shared by rendering and extraction."""

FILE_SUFFIX = ".pdf"

# Static text printed on an invoice.
TITLE = "INVOICE"
ITEMS_MARKER = "--- Line Items ---"
WITHHELD_TOTAL = "MISSING"

# The label printed before each header field, in print order.
LABELS = {
    "invoice_number": "Invoice Number",
    "invoice_date": "Invoice Date",
    "currency": "Currency",
    "vendor_name": "Vendor",
    "vendor_address": "Vendor Address",
    "customer_name": "Customer",
    "customer_address": "Customer Address",
    "subtotal": "Subtotal",
    "tax_rate_pct": "Tax Rate",
    "tax_amount": "Tax Amount",
    "total": "Total Amount",
}

# A line item is printed as a description and three captioned numbers, joined by the separator.
ITEM_SEPARATOR = "|"
QUANTITY_CAPTION = "Qty: "
UNIT_PRICE_CAPTION = "Unit Price: "
LINE_TOTAL_CAPTION = "Total: "
