-- The funnel steps, each with a pattern of its event names.
SELECT * FROM (VALUES
    (1, 'app_launch', 'app_launch'),
    (2, 'catalog_main', 'delivery_catalogScreen_(view|categoryLvl2Snippet_snippetCard_(visible|view))'),
    (3, 'catalog_listing',
        'delivery_itemScreen_(view|productListing_view|item_visible|item_view|productListing_item_view)'),
    (4, 'search_main', 'delivery_searchScreen_(view|searchInput_visible|searchInput_view)'),
    (5, 'search_result',
        'delivery_searchScreen_(searchResult_item_visible|productListing_item_view|searchResult_item_view)'),
    (6, 'product_screen', 'delivery_productScreen_view'),
    (7, 'product_screen_to_cart', 'delivery_productScreen_toCart_click'),
    (8, 'listing_to_cart', 'delivery_itemScreen_(productListing_)?toCart_click'),
    (9, 'listing_to_item', 'delivery_itemScreen_(productListing_)?item_click'),
    (10, 'search_screen_to_cart', 'delivery_searchScreen_(productListing_)?toCart_click'),
    (11, 'cart_visit', 'cart_cartScreen_view'),
    (12, 'cart_2_checkout', 'cart_cartScreen_checkoutButton_click'),
    (13, 'checkout_visit', 'checkout_checkoutScreen_view'),
    (14, 'pay_button_pushed', 'checkout_checkoutScreen_checkoutButton_click'),
    (15, 'purchase', 'delivery_purchase_verified')
) AS steps(step_no, step, names)
