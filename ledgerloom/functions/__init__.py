"""Column expressions for ledger timestamps and transaction documents."""
