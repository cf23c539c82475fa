"""Reports on the claims, and audits of the mail, sheets and loads that produced them."""
