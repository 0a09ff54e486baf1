-- Silver rows under gold names.
SELECT hr AS hr_referencia, c AS cd_letreiro, cl AS cd_linha, sl AS nu_sentido, lt1 AS ds_destino, lt0 AS ds_origem,
       qv AS qtde_veiculos_localizados, p AS cd_prefixo_veiculo, a AS flg_acessibilidade, ta AS hr_localizacao,
       py AS latitude, px AS longitude, sv, vs_is, dt_delta, dt_processamento
FROM silver_positions
