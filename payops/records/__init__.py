"""Domain logic for source records: orders, tickets, appeals, invoice changes and failure causes."""
