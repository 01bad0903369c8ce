"""Jobs on the shop's catalog, order, payment and cart data, with a focus on groceries."""
