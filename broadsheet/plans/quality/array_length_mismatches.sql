SELECT record_id, user_id,
       coalesce(len(pages), -1)::INT AS n_pages,
       len(times)::INT AS n_times,
       coalesce(len(clicks), -1)::INT AS n_clicks,
       coalesce(len(time_on_page), -1)::INT AS n_time_on_page,
       coalesce(len(scroll_percentage), -1)::INT AS n_scroll_percentage,
       coalesce(len(page_visits), -1)::INT AS n_page_visits
FROM prepare_histories
WHERE list_unique(
    [n_pages, n_times, n_clicks, n_time_on_page, n_scroll_percentage, n_page_visits]) > 1
