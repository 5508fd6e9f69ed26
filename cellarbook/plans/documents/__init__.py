"""Download plans and archive manifests for receipts and wine notes."""
