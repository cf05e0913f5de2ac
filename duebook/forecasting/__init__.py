"""Models trained on payment history to predict days to pay and slow-payment risk for newer invoices."""
